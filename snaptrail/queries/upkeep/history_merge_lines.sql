SELECT
    snapshot_hash,
    snapshot_tag,
    snapshot_ts,
    count(*) FILTER (line_id IS NULL) AS rows_before,
    count(line_id) AS rows_offered,
    count(*) FILTER (
        line_id IS NULL OR snapshot_tag NOT IN (SELECT snapshot_tag FROM dataset_history)
    ) AS rows_after
FROM (FROM dataset_history UNION ALL BY NAME FROM {{import_jsonl}})
GROUP BY ALL
