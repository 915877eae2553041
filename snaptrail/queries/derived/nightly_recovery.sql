WITH history_0 AS (FROM dataset_history),
picks_1 AS MATERIALIZED (
    WITH dataset_history AS (FROM history_0), night (cap, can_fail) AS (SELECT 5, true)
    FROM {{one_night}}
),
history_1 AS MATERIALIZED (
    WITH dataset_history AS (FROM history_0), tonight AS (FROM picks_1) FROM {{after_night}}
),
picks_2 AS MATERIALIZED (
    WITH dataset_history AS (FROM history_1), night (cap, can_fail) AS (SELECT NULL, true)
    FROM {{one_night}}
),
history_2 AS MATERIALIZED (
    WITH dataset_history AS (FROM history_1), tonight AS (FROM picks_2) FROM {{after_night}}
),
picks_3 AS MATERIALIZED (
    WITH dataset_history AS (FROM history_2), night (cap, can_fail) AS (SELECT NULL, false)
    FROM {{one_night}}
),
history_3 AS MATERIALIZED (
    WITH dataset_history AS (FROM history_2), tonight AS (FROM picks_3) FROM {{after_night}}
),
stops (night, stopped_at) AS (
    SELECT 1, arg_min(snapshot_hash, load_order) FROM picks_1 WHERE is_blocked
    UNION ALL
    SELECT 2, arg_min(snapshot_hash, load_order) FROM picks_2 WHERE is_blocked
    UNION ALL
    SELECT 3, arg_min(snapshot_hash, load_order) FROM picks_3 WHERE is_blocked
),
counts AS (
    (WITH dataset_history AS (FROM history_1) SELECT 1 AS built, * FROM {{night_counts}})
    UNION ALL
    (WITH dataset_history AS (FROM history_2) SELECT 2 AS built, * FROM {{night_counts}})
    UNION ALL
    (WITH dataset_history AS (FROM history_3) SELECT 3 AS built, * FROM {{night_counts}})
),
sources AS (
    SELECT
        night,
        table_name,
        stopped_at,
        max(night) FILTER (stopped_at IS NULL OR table_name = 'dataset_history')
            OVER (PARTITION BY table_name ORDER BY night) AS built
    FROM stops JOIN counts ON counts.built = night
)
SELECT night, table_name, stopped_at, coalesce(COLUMNS('.*_count'), 0) AS '\0'
FROM sources LEFT JOIN counts USING (built, table_name)
