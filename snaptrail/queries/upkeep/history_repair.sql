WITH damaged AS (FROM {{load_reconciliation}} WHERE NOT is_equal)
SELECT * FROM dataset_history ANTI JOIN damaged USING (snapshot_hash, snapshot_tag, snapshot_ts)
UNION ALL
SELECT * FROM {{source_of_loads}} SEMI JOIN damaged USING (snapshot_hash, snapshot_tag, snapshot_ts)
