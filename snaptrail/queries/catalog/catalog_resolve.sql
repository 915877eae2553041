SELECT snapshot_hash, snapshot_tag, created::TIMESTAMP AS snapshot_ts
FROM {{long_tags}}
WHERE snapshot_tag IS NOT NULL
