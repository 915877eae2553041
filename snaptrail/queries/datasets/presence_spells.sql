WITH runs AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY id ORDER BY day) AS run
    FROM {{attendance}}
    WHERE id IS NOT NULL AND copies > 0
)
SELECT
    id,
    (row_number() OVER (PARTITION BY id ORDER BY run))::INTEGER AS spell_no,
    min(day) AS first_day,
    max(day) AS last_day,
    count(*) AS days_present,
    last(next_day ORDER BY day) AS removed_on
FROM runs
GROUP BY id, run
