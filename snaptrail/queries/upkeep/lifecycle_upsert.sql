WITH loaded AS {{incremental_sync}}
SELECT * FROM (
    WITH dataset_history AS (FROM loaded)
    SELECT *
    FROM {{entity_lifecycle}}
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY domain, name, description, updated_at, created_at, resource, classification,
            metadata, permalink, link, owner, last_seen_in_image, last_seen_in_tag,
            first_seen_in_image, first_seen_in_tag
    ) = 1
)
