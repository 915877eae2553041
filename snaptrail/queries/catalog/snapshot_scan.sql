SELECT *
FROM {{export_csv}}
WHERE snapshot_hash IN (
    SELECT snapshot_hash
    FROM snapshot_catalog
    WHERE list_contains([node.tag FOR node IN tag_list.nodes], 'latest')
)
