WITH updates AS (
    SELECT
        *,
        epoch_us(updated_at - lag(updated_at) OVER (PARTITION BY id ORDER BY updated_at)) AS gap
    FROM (SELECT DISTINCT id, updated_at FROM dataset_history WHERE updated_at <= snapshot_ts)
),
rhythms AS (
    SELECT id, count(*) AS update_count, max(updated_at) AS last_update, median(gap) AS gap
    FROM updates
    GROUP BY id
    HAVING update_count >= 3
)
SELECT
    id,
    update_count,
    last_update,
    gap / 1e6 AS median_gap_seconds,
    snapshot_ts = (SELECT max(snapshot_ts) FROM dataset_history)
        AND epoch_us(snapshot_ts) - epoch_us(last_update) > 2 * gap AS is_overdue
FROM rhythms
JOIN {{last_rows}} USING (id)
