SELECT
    snapshot_hash,
    CASE
        WHEN created IS NULL THEN 'waiting'
        WHEN snapshot_tag IS NULL THEN 'untagged'
        ELSE 'loaded'
    END AS status,
    snapshot_tag,
    if(status = 'loaded', created, NULL)::TIMESTAMP AS snapshot_ts,
    rows_received,
    if(status = 'loaded', rows_received, 0) AS rows_loaded
FROM (SELECT snapshot_hash, count(*) AS rows_received FROM snapshot_rows GROUP BY ALL)
LEFT JOIN {{long_tags}} USING (snapshot_hash)
