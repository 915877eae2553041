WITH first_rows AS (
    SELECT *, if(created_at <= snapshot_ts, day - created_at::DATE, NULL) AS lag_days
    FROM {{ranked_rows}}
    WHERE id IS NOT NULL AND snapshot_ts > TIMESTAMP '2022-01-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts, row_rank) = 1
)
SELECT
    domain,
    count(*) AS new_datasets,
    count(*) - count(lag_days) AS unknown_lag,
    median(lag_days) AS median_lag_days,
    max(lag_days)::INTEGER AS max_lag_days
FROM first_rows
WHERE day > (SELECT min(day) FROM {{recent_rows}})
GROUP BY domain
