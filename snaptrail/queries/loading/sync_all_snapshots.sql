SELECT * FROM {{old_loads}}
UNION ALL
SELECT snapshot_hash, snapshot_tag, snapshot_ts, count(*), true
FROM {{history_append}}
WHERE snapshot_tag NOT IN (SELECT snapshot_tag FROM dataset_history)
GROUP BY ALL
