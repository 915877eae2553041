SELECT response_id, node_no, snapshot_hash, created, unnest(if(len(tags) > 0, tags, [NULL])) AS tag
FROM {{listed_entries}}
