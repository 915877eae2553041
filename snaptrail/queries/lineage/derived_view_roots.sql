WITH RECURSIVE links AS (SELECT id, parent_id FROM {{payload_flatten}}),
walks (id, reached, path) AS (
    SELECT id, id, [id] FROM links
    UNION ALL
    SELECT walks.id, parent_id, list_append(path, parent_id)
    FROM walks
    JOIN links ON links.id = reached
    WHERE NOT list_contains(path, parent_id)
),
ends AS (
    SELECT
        walks.id,
        if(links.id IS NULL, 'orphan', 'rooted') AS status,
        reached AS root_id,
        (len(path) - 1)::INTEGER AS depth
    FROM walks
    LEFT JOIN links ON links.id = reached
    WHERE parent_id IS NULL
)
SELECT
    id,
    coalesce(status, 'cycle') AS status,
    root_id,
    depth,
    EXISTS (
        FROM dataset_history AS newest
        WHERE newest.id = root_id AND snapshot_ts = (SELECT max(snapshot_ts) FROM dataset_history)
    ) AS root_is_live
FROM links
LEFT JOIN ends USING (id)
