-- The history rows that the next load appends.
SELECT exported.* EXCLUDE (snapshot_hash), snapshot_hash, snapshot_tag, snapshot_ts
FROM {{export_csv}} AS exported
JOIN {{load_plan}} USING (snapshot_hash)
