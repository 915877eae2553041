SELECT id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
FROM {{history_since}}
GROUP BY id
