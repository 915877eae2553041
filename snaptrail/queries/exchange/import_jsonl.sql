WITH objects AS (
    SELECT line_id, if(json_valid(line_text), line_text, NULL) AS line
    FROM result_lines
),
good AS MATERIALIZED (
    SELECT *
    FROM objects
    WHERE json_type(line) = 'OBJECT'
        AND list_bool_and([
            coalesce(json_type(line, key), 'NULL') IN ('VARCHAR', 'NULL')
            FOR key IN [
                'id', 'domain', 'name', 'description', 'updated_at', 'created_at', 'resource',
                'classification', 'metadata', 'permalink', 'link', 'owner'
            ]
        ])
        AND list_bool_and([
            coalesce(json_type(line, key), 'NULL') = 'VARCHAR'
            FOR key IN ['snapshot_hash', 'snapshot_tag', 'snapshot_ts']
        ])
        AND list_bool_and([
            moment IS NULL OR (
                regexp_full_match(moment, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                AND try_cast(moment AS TIMESTAMP) IS NOT NULL
            )
            FOR moment IN (line ->> ['updated_at', 'created_at', 'snapshot_ts'])
        ])
)
SELECT
    line_id,
    line ->> 'id' AS id,
    line ->> 'domain' AS domain,
    line ->> 'name' AS name,
    line ->> 'description' AS description,
    (line ->> 'updated_at')::TIMESTAMP AS updated_at,
    (line ->> 'created_at')::TIMESTAMP AS created_at,
    line ->> 'resource' AS resource,
    line ->> 'classification' AS classification,
    line ->> 'metadata' AS metadata,
    line ->> 'permalink' AS permalink,
    line ->> 'link' AS link,
    line ->> 'owner' AS owner,
    line ->> 'snapshot_hash' AS snapshot_hash,
    line ->> 'snapshot_tag' AS snapshot_tag,
    (line ->> 'snapshot_ts')::TIMESTAMP AS snapshot_ts
FROM good
