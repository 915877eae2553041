SELECT
    snapshot_hash, id, domain, name, description, updated_at, created_at, resource, classification,
    metadata, permalink, link, owner
FROM snapshot_rows
