WITH loaded AS {{incremental_sync}},
logs AS (
    SELECT *, false AS is_new FROM {{daily_diff}}
    UNION ALL
    SELECT *, true FROM (WITH dataset_history AS (FROM loaded) FROM {{daily_diff}})
)
SELECT
    day,
    id,
    is_added,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_after
FROM logs
GROUP BY ALL
HAVING rows_before <> rows_after
