-- What a build from the history would hold, and the history's own counts.
SELECT * FROM {{build_tables}}
UNION ALL
SELECT 'dataset_history', count(*), count(DISTINCT id), 0 FROM dataset_history
