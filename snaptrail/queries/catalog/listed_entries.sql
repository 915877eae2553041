-- The nodes of the good answers.
SELECT
    response_id,
    fetched_at,
    node_no::INTEGER AS node_no,
    node ->> 'imageHash' AS snapshot_hash,
    node ->> 'created' AS created,
    [
        entry ->> 'tag'
        FOR entry IN json_extract(node, '$.tagsByNamespaceAndRepositoryAndImageHash.nodes[*]')
    ] AS tags
FROM (
    SELECT response_id, fetched_at, unnest(nodes) AS node, generate_subscripts(nodes, 1) AS node_no
    FROM {{good_responses}}
)
