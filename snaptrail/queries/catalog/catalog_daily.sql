SELECT snapshot_ts::DATE AS day, *
FROM {{catalog_resolve}}
QUALIFY row_number() OVER (PARTITION BY snapshot_ts::DATE ORDER BY snapshot_ts, snapshot_hash) = 1
