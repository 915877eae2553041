WITH loads AS {{loaded_snapshots}},
pending AS {{load_plan}}
SELECT
    (SELECT count(*) FROM {{catalog_daily}}) AS available,
    (SELECT count(*) FROM loads) AS loaded,
    (
        SELECT snapshot_tag FROM loads ORDER BY snapshot_ts DESC, snapshot_tag DESC LIMIT 1
    ) AS latest_loaded_tag,
    (SELECT max(snapshot_ts) FROM loads) AS latest_loaded_ts,
    (SELECT count(*) FROM pending) AS pending,
    (SELECT arg_min(snapshot_tag, snapshot_ts) FROM pending) AS first_pending_tag,
    (SELECT arg_max(snapshot_tag, snapshot_ts) FROM pending) AS last_pending_tag
