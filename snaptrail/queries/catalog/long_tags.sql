-- Every catalog entry with its greatest 15-character tag, if any.
SELECT
    snapshot_hash,
    created,
    list_max([node.tag FOR node IN tag_list.nodes IF length(node.tag) = 15]) AS snapshot_tag
FROM snapshot_catalog
