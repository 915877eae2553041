SELECT
    days.day::TIMESTAMP AS day,
    days.prev_day::TIMESTAMP AS prev_day,
    (days.day - days.prev_day)::INTEGER AS gap_days,
    count(DISTINCT snapshot_hash) AS snapshot_count
FROM {{observed_days}} AS days
JOIN {{recent_rows}} USING (day)
GROUP BY ALL
