-- The loads that were there before a run.
SELECT snapshot_hash, snapshot_tag, snapshot_ts, count(*) AS row_count, false AS is_new
FROM dataset_history
GROUP BY ALL
