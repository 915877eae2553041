-- The picks that a night plans, given its cap and whether exports can fail in the table `night`.
WITH blocked AS {{blocked_snapshots}},
planned AS (
    SELECT plan.*, can_fail AND snapshot_hash IN (FROM blocked) AS is_blocked
    FROM {{load_plan}} AS plan, night
    WHERE cap IS NULL OR load_order <= cap
)
SELECT *, NOT bool_or(is_blocked) OVER (ORDER BY load_order) AS is_loaded
FROM planned
