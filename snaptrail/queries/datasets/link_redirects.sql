SELECT
    id,
    link AS old_link,
    first(link) OVER (PARTITION BY id ORDER BY max(snapshot_ts) DESC, link) AS new_link,
    max(snapshot_ts) AS last_used
FROM dataset_history
WHERE id IS NOT NULL AND link IS NOT NULL
GROUP BY id, link
QUALIFY last_used < max(last_used) OVER (PARTITION BY id)
