WITH least_rows AS (
    FROM {{ranked_rows}}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, id ORDER BY row_rank) = 1
),
old AS (FROM least_rows WHERE snapshot_ts = (SELECT min(snapshot_ts) FROM {{history_since}})),
new AS (FROM least_rows WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM {{history_since}}))
SELECT
    id,
    CASE
        WHEN old.id IS NULL THEN 'added'
        WHEN new.id IS NULL THEN 'removed'
        ELSE 'edited'
    END AS change,
    CASE WHEN change = 'edited' THEN concat_ws(
        ',',
        if(old.domain IS DISTINCT FROM new.domain, 'domain', NULL),
        if(old.name IS DISTINCT FROM new.name, 'name', NULL),
        if(old.description IS DISTINCT FROM new.description, 'description', NULL),
        if(old.updated_at IS DISTINCT FROM new.updated_at, 'updated_at', NULL),
        if(old.created_at IS DISTINCT FROM new.created_at, 'created_at', NULL),
        if(old.resource IS DISTINCT FROM new.resource, 'resource', NULL),
        if(old.classification IS DISTINCT FROM new.classification, 'classification', NULL),
        if(old.metadata IS DISTINCT FROM new.metadata, 'metadata', NULL),
        if(old.permalink IS DISTINCT FROM new.permalink, 'permalink', NULL),
        if(old.link IS DISTINCT FROM new.link, 'link', NULL),
        if(old.owner IS DISTINCT FROM new.owner, 'owner', NULL)
    ) END AS changed_columns,
    if(change = 'removed', old.domain, new.domain) AS domain,
    if(change = 'removed', old.name, new.name) AS name
FROM old
FULL JOIN new USING (id)
WHERE changed_columns IS DISTINCT FROM ''
