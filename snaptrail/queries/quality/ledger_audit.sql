SELECT
    loads.*,
    entries.snapshot_tag AS catalog_tag,
    CASE
        WHEN entries.snapshot_hash IS NULL THEN 'unlisted'
        WHEN entries.snapshot_tag IS DISTINCT FROM loads.snapshot_tag THEN 'retagged'
        WHEN loads.snapshot_hash NOT IN (SELECT snapshot_hash FROM {{catalog_daily}})
            THEN 'superseded'
        ELSE 'current'
    END AS status
FROM {{loaded_snapshots}} AS loads
LEFT JOIN {{long_tags}} AS entries USING (snapshot_hash)
