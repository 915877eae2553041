WITH days AS {{observed_days}}
SELECT
    date_trunc('week', first_seen)::DATE AS cohort_week,
    date_trunc('week', day)::DATE AS week,
    count(*) AS cohort_size,
    count(*) FILTER (copies > 0) AS retained,
    retained / cohort_size AS retention
FROM {{entity_bounds}}
JOIN {{attendance}} USING (id)
WHERE first_seen::DATE > (SELECT min(day) FROM days)
    AND day IN (SELECT max(day) FROM days GROUP BY date_trunc('week', day))
    AND day >= cohort_week
GROUP BY cohort_week, week
