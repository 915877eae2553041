-- The answers that are complete listings, each with its nodes.
SELECT response_id, fetched_at, json_extract(answer, '$.data.images.nodes[*]') AS nodes
FROM (SELECT *, if(json_valid(body), body, NULL) AS answer FROM catalog_responses)
WHERE json_type(answer, '$.data.images.nodes') = 'ARRAY' AND NOT json_exists(answer, '$.errors')
