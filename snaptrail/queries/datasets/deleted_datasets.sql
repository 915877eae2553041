SELECT
    id,
    domain,
    name,
    permalink,
    first_seen,
    last_seen,
    later.snapshot_ts AS deleted_at,
    later.snapshot_tag AS deleted_in_tag
FROM {{entity_bounds}}
JOIN {{last_rows}} USING (id)
JOIN {{loaded_snapshots}} AS later ON later.snapshot_ts > last_seen
QUALIFY row_number() OVER (PARTITION BY id ORDER BY later.snapshot_ts, later.snapshot_tag) = 1
