-- The dates after the cutoff that have a row, numbered from 1, with their neighbours.
SELECT
    day,
    row_number() OVER by_day AS day_no,
    lag(day) OVER by_day AS prev_day,
    lead(day) OVER by_day AS next_day
FROM {{recent_rows}}
GROUP BY day
WINDOW by_day AS (ORDER BY day)
