-- The daily picks of each good answer. `is_readable` says that all its tagged times are.
WITH tagged AS (
    SELECT
        response_id,
        fetched_at,
        snapshot_hash,
        list_max([tag FOR tag IN tags IF length(tag) = 15]) AS snapshot_tag,
        try_cast(created AS TIMESTAMP) AS snapshot_ts
    FROM {{listed_entries}}
    WHERE snapshot_tag IS NOT NULL
)
SELECT
    *,
    bool_and(coalesce(isfinite(snapshot_ts), false)) OVER (PARTITION BY response_id) AS is_readable
FROM tagged
QUALIFY row_number() OVER (
    PARTITION BY response_id, snapshot_ts::DATE ORDER BY snapshot_ts, snapshot_hash, snapshot_tag
) = 1
