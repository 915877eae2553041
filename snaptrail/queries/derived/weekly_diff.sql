SELECT date_trunc('week', day)::TIMESTAMP AS week, id, last(is_added ORDER BY day) AS is_added
FROM {{stream_daily_diff}} AS changes
GROUP BY week, id
HAVING first(changes.is_added ORDER BY day) = last(changes.is_added ORDER BY day)
