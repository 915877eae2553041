SELECT exported.* EXCLUDE (snapshot_hash), snapshot_hash, snapshot_tag, snapshot_ts
FROM {{export_csv}} AS exported
JOIN {{catalog_resolve}} USING (snapshot_hash)
