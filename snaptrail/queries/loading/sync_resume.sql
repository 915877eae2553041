WITH blocked AS {{blocked_snapshots}},
pending AS (
    SELECT
        *,
        NOT bool_or(snapshot_hash IN (FROM blocked)) OVER (ORDER BY load_order) AS is_before_stop
    FROM {{pending_sizes}}
),
runs AS (
    SELECT
        *,
        CASE
            WHEN source_rows = 0 THEN NULL
            WHEN is_before_stop THEN 1
            WHEN snapshot_tag NOT IN (
                SELECT snapshot_tag FROM pending WHERE is_before_stop AND source_rows > 0
            ) THEN 2
        END AS loaded_in_run
    FROM pending
)
SELECT
    snapshot_hash,
    snapshot_tag,
    snapshot_ts,
    loaded_in_run,
    if(loaded_in_run IS NULL, 0, source_rows) AS row_count
FROM runs
