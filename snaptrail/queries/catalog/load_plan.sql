SELECT (row_number() OVER (ORDER BY snapshot_ts))::INTEGER AS load_order, * EXCLUDE (day)
FROM {{catalog_daily}}
WHERE snapshot_tag NOT IN (SELECT snapshot_tag FROM dataset_history)
