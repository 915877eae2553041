WITH kept_days AS (
    SELECT day::DATE
    FROM {{observed_days}}
    QUALIFY prev_day IS NULL
        OR date_trunc('week', day) IS DISTINCT FROM date_trunc('week', next_day)
        OR date_trunc('month', day) IS DISTINCT FROM date_trunc('month', next_day)
        OR day >= max(day) OVER () - INTERVAL 30 DAY
)
SELECT
    *,
    if(snapshot_ts > '2022-01-01' AND snapshot_ts::DATE IN (FROM kept_days), 'history', 'archive')
        AS stored_in
FROM dataset_history
