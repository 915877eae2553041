SELECT 'week' AS grain, week AS period_start, id, is_added FROM {{weekly_diff}}
UNION ALL
SELECT 'month', * FROM {{monthly_diff}}
