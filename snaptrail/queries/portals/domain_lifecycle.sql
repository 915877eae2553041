SELECT
    domain,
    min(snapshot_ts) AS first_seen,
    max(snapshot_ts) AS last_seen,
    count(DISTINCT day) AS days_seen,
    count(DISTINCT id) AS datasets_ever,
    count(DISTINCT id) FILTER (is_newest) AS datasets_now,
    bool_or(is_newest) AS exists_in_latest
FROM (SELECT *, snapshot_ts = max(snapshot_ts) OVER () AS is_newest FROM {{recent_rows}})
WHERE domain IS NOT NULL
GROUP BY domain
