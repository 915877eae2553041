WITH months AS (
    SELECT unnest(
        generate_series(date_trunc('month', min(snapshot_ts)), max(snapshot_ts), INTERVAL 1 MONTH)
    ) AS as_of
    FROM dataset_history
),
in_force AS (
    SELECT
        as_of,
        (SELECT max(snapshot_ts) FROM dataset_history WHERE snapshot_ts <= as_of) AS snapshot_ts
    FROM months
)
SELECT DISTINCT * EXCLUDE (snapshot_hash, snapshot_tag)
FROM in_force
JOIN dataset_history USING (snapshot_ts)
WHERE id IS NOT NULL
