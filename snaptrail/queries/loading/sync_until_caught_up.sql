WITH RECURSIVE runs (run_no, backlog) AS (
    SELECT 1, list(pending ORDER BY load_order)
    FROM {{pending_sizes}} AS pending
    UNION ALL
    SELECT run_no + 1, [pick FOR pick IN backlog IF NOT list_contains(loaded, pick.snapshot_tag)]
    FROM (
        SELECT *, [pick.snapshot_tag FOR pick IN backlog[:5] IF pick.source_rows > 0] AS loaded
        FROM runs
    )
    WHERE len(loaded) > 0
)
SELECT
    run_no, pick.snapshot_hash, pick.snapshot_tag, pick.snapshot_ts, pick.source_rows AS rows_added
FROM (SELECT run_no, unnest(backlog[:5]) AS pick FROM runs)
