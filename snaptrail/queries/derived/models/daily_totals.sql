-- A user's model, in Spark SQL: each day's additions and removals, and their running balance.
WITH days AS (
    SELECT
        day,
        count(DISTINCT id) FILTER (WHERE is_added) AS added,
        count(DISTINCT id) FILTER (WHERE NOT is_added) AS removed,
        count_if(id IS NULL) AS null_id_rows
    FROM daily_diff
    GROUP BY day
)
SELECT *, sum(added - removed) OVER (ORDER BY day) AS net_to_date
FROM days
