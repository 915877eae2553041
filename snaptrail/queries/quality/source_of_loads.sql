-- What each load would hold if it were taken from its source export again.
SELECT exported.* EXCLUDE (snapshot_hash), snapshot_hash, snapshot_tag, snapshot_ts
FROM {{export_csv}} AS exported
JOIN {{loaded_snapshots}} USING (snapshot_hash)
