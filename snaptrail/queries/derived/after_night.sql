-- The history once the picks of the table `tonight` are loaded.
SELECT * FROM dataset_history
UNION ALL
SELECT * FROM {{pending_rows}}
WHERE snapshot_hash IN (SELECT snapshot_hash FROM tonight WHERE is_loaded)
