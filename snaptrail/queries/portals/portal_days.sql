-- Every portal on every observed day, with the ids it listed.
WITH seen AS (
    SELECT domain, day, list_distinct(list(id)) AS ids
    FROM {{recent_rows}}
    WHERE domain IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT domain, unnest((SELECT list(days) FROM {{observed_days}} AS days), recursive := true)
    FROM (SELECT DISTINCT domain FROM seen)
)
SELECT grid.*, seen.ids IS NOT NULL AS is_present, coalesce(seen.ids, []) AS ids
FROM grid
LEFT JOIN seen USING (domain, day)
