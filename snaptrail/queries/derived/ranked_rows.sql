-- All rows with their date and `row_rank`: their place when compared column by column.
SELECT
    *,
    snapshot_ts::DATE AS day,
    row_number() OVER (
        ORDER BY id, domain, name, description, updated_at, created_at, resource, classification,
            metadata, permalink, link, owner, snapshot_hash, snapshot_tag
    ) AS row_rank
FROM dataset_history
