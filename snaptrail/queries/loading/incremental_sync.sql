SELECT * FROM dataset_history
UNION ALL
SELECT * FROM {{pending_rows}}
