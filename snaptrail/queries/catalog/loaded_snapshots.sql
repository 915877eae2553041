SELECT DISTINCT snapshot_hash, snapshot_tag, snapshot_ts
FROM dataset_history
