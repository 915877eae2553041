SELECT date_trunc('month', day)::TIMESTAMP AS month, id, last(is_added ORDER BY day) AS is_added
FROM {{stream_daily_diff}} AS changes
GROUP BY month, id
HAVING first(changes.is_added ORDER BY day) = last(changes.is_added ORDER BY day)
