WITH labelled AS (
    SELECT *, unnest(['both', 'category', 'type', 'all']) AS level
    FROM {{monthly_diff}}
    JOIN {{payload_flatten}} USING (id)
)
SELECT
    month,
    level,
    if(level IN ('both', 'category'), category, NULL) AS category,
    if(level IN ('both', 'type'), asset_type, NULL) AS asset_type,
    count(*) FILTER (is_added) AS added,
    count(*) FILTER (NOT is_added) AS removed
FROM labelled
GROUP BY ALL
