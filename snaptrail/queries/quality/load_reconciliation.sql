WITH source AS {{source_of_loads}},
tallied AS (
    SELECT *, 'history' AS side FROM dataset_history
    UNION ALL
    SELECT *, 'source' FROM source
    UNION ALL
    SELECT *, 'missing' FROM (FROM source EXCEPT ALL FROM dataset_history)
    UNION ALL
    SELECT *, 'extra' FROM (FROM dataset_history EXCEPT ALL FROM source)
)
SELECT
    snapshot_hash,
    snapshot_tag,
    snapshot_ts,
    count(*) FILTER (side = 'history') AS history_rows,
    count(*) FILTER (side = 'source') AS source_rows,
    count(*) FILTER (side = 'missing') AS missing_rows,
    count(*) FILTER (side = 'extra') AS extra_rows,
    missing_rows + extra_rows = 0 AS is_equal
FROM tallied
GROUP BY snapshot_hash, snapshot_tag, snapshot_ts
HAVING source_rows > 0
