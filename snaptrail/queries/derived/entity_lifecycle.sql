WITH seen AS (
    SELECT
        *,
        min(snapshot_ts) OVER (PARTITION BY id) AS first_seen,
        max(snapshot_ts) OVER (PARTITION BY id) AS last_seen,
        max(snapshot_ts) OVER () AS newest
    FROM {{history_since}}
)
SELECT
    closing.* EXCLUDE (snapshot_hash, snapshot_tag, snapshot_ts, newest),
    opening.snapshot_tag AS first_seen_in_tag,
    closing.snapshot_tag AS last_seen_in_tag,
    opening.snapshot_hash AS first_seen_in_image,
    closing.snapshot_hash AS last_seen_in_image,
    closing.snapshot_ts = closing.newest AS exists_in_latest
FROM (FROM seen WHERE snapshot_ts = last_seen) AS closing
JOIN (FROM seen WHERE snapshot_ts = first_seen) AS opening USING (id)
