SELECT *
FROM dataset_history
WHERE snapshot_ts > TIMESTAMP '2022-01-01'
