SELECT snapshot_tag, snapshot_hash, snapshot_ts, response_id, fetched_at AS requested_at
FROM {{listed_picks}}
WHERE is_readable
QUALIFY row_number() OVER (
    PARTITION BY snapshot_tag ORDER BY fetched_at, response_id, snapshot_ts
) = 1
