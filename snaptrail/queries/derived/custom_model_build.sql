WITH members AS (SELECT day, count(DISTINCT id) AS size FROM {{recent_rows}} GROUP BY day)
SELECT
    changes.day,
    count(DISTINCT id) FILTER (is_added) AS added,
    count(DISTINCT id) FILTER (NOT is_added) AS removed,
    count(*) - count(id) AS null_id_rows,
    any_value(size) - (SELECT arg_min(size, day) FROM members) AS net_to_date
FROM {{daily_diff}} AS changes
JOIN members ON members.day = changes.day
GROUP BY changes.day
