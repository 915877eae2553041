WITH remaining AS (
    SELECT *
    FROM dataset_history
    SEMI JOIN (FROM {{ledger_audit}} WHERE status = 'current')
        USING (snapshot_hash, snapshot_tag, snapshot_ts)
),
both_builds AS (
    SELECT *, false AS is_new FROM {{derived_rows}}
    UNION ALL
    (WITH dataset_history AS (FROM remaining) SELECT *, true FROM {{derived_rows}})
)
SELECT
    * EXCLUDE (is_new),
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_after
FROM both_builds
GROUP BY ALL
HAVING rows_before <> rows_after
