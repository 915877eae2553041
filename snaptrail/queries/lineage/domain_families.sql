WITH RECURSIVE listed AS (
    SELECT DISTINCT domain, id FROM dataset_history WHERE domain IS NOT NULL AND id IS NOT NULL
),
reach (domain, other) AS (
    SELECT domain, domain FROM listed
    UNION
    SELECT reach.domain, twin.domain
    FROM reach
    JOIN listed ON listed.domain = reach.other
    JOIN listed AS twin USING (id)
)
SELECT
    reach.domain,
    min(other) AS family_id,
    count(DISTINCT other) AS family_size,
    count(DISTINCT id) AS family_datasets
FROM reach
JOIN listed ON listed.domain = reach.other
GROUP BY reach.domain
