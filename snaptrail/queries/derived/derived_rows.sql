-- The time, id and flag of every row of the four standard tables.
SELECT 'entity_lifecycle' AS table_name, last_seen AS row_ts, id, exists_in_latest AS flag
FROM {{entity_lifecycle}}
UNION ALL
SELECT 'daily_diff', * FROM {{daily_diff}}
UNION ALL
SELECT 'weekly_diff', * FROM {{weekly_diff}}
UNION ALL
SELECT 'monthly_diff', * FROM {{monthly_diff}}
