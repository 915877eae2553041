WITH fields AS (
    SELECT id, day, field, new_value
    FROM (FROM {{daily_rows}} WHERE snapshot_ts > TIMESTAMP '2022-01-01')
    UNPIVOT INCLUDE NULLS (
        new_value FOR field IN (
            domain, name, description, resource, classification, metadata, permalink, link, owner
        )
    )
)
SELECT
    id,
    day,
    field,
    lag(day) OVER earlier AS prev_day,
    lag(new_value) OVER earlier AS old_value,
    new_value
FROM fields
WINDOW earlier AS (PARTITION BY id, field ORDER BY day)
QUALIFY prev_day IS NOT NULL AND old_value IS DISTINCT FROM new_value
