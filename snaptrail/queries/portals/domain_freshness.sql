WITH ages AS (
    SELECT
        domain,
        max(snapshot_ts)::DATE - (max(updated_at) FILTER (updated_at <= snapshot_ts))::DATE AS age
    FROM dataset_history
    WHERE id IS NOT NULL AND snapshot_ts = (SELECT max(snapshot_ts) FROM dataset_history)
    GROUP BY domain, id
)
SELECT
    domain,
    count(*) AS datasets,
    count(*) - count(age) AS unknown_age,
    count(*) FILTER (age <= 30) AS fresh,
    count(*) FILTER (age > 365) AS stale,
    median(age) AS median_age_days
FROM ages
GROUP BY domain
