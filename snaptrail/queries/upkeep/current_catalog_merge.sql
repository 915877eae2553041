WITH mirrored AS (
    FROM dataset_history WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM dataset_history)
),
offered AS (
    FROM mirrored
    UNION ALL
    FROM {{initial_sync}} WHERE snapshot_ts > ALL (SELECT snapshot_ts FROM mirrored)
),
sides AS (
    SELECT *, false AS is_new FROM mirrored
    UNION ALL
    SELECT *, true FROM offered WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM offered)
),
payloads AS (
    SELECT
        id,
        is_new,
        struct_pack(
            id, domain, name, description, updated_at, created_at, resource, classification,
            metadata, permalink, link, owner
        ) AS payload
    FROM sides
    WHERE id IS NOT NULL
),
paired AS (
    SELECT min(payload) FILTER (NOT is_new) AS old, min(payload) FILTER (is_new) AS new
    FROM payloads
    GROUP BY id
)
SELECT
    unnest(coalesce(new, old)),
    CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'deleted'
        WHEN old IS DISTINCT FROM new THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM paired
