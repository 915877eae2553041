-- Every id on every observed day, with its number of rows then and on the day before.
WITH recent AS {{recent_rows}},
counted AS (SELECT id, day, count(*) AS n FROM recent GROUP BY ALL),
grid AS (
    SELECT id, unnest((SELECT list(days) FROM {{observed_days}} AS days), recursive := true)
    FROM (SELECT DISTINCT id FROM recent)
)
SELECT
    grid.*,
    coalesce(n, 0) AS copies,
    lag(coalesce(n, 0)) OVER (PARTITION BY grid.id ORDER BY day_no) AS prev_copies
FROM grid
LEFT JOIN counted ON grid.id IS NOT DISTINCT FROM counted.id AND grid.day = counted.day
