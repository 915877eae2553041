SELECT
    week,
    domain,
    count(*) FILTER (is_added) AS added,
    count(*) FILTER (is_added AND date_trunc('week', first_seen) = week) AS first_time,
    count(*) FILTER (NOT is_added) AS removed,
    added - removed AS net_change
FROM {{weekly_diff}}
JOIN {{last_rows}} USING (id)
JOIN {{entity_bounds}} USING (id)
GROUP BY week, domain
