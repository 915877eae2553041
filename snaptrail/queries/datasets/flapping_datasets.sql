WITH sighted AS (
    SELECT id, day, nullif(lag(days_away) OVER (PARTITION BY id ORDER BY day), 0) AS gap
    FROM {{absences}}
    WHERE copies > 0
)
SELECT
    id,
    count(gap) AS gap_count,
    sum(gap)::BIGINT AS days_missed,
    max(gap) AS longest_gap,
    count(*) AS days_present,
    max(day) FILTER (gap > 0) AS last_return
FROM sighted
GROUP BY id
HAVING gap_count >= 3
