SELECT
    table_name,
    count(flag) AS row_count,
    count(DISTINCT id) AS id_count,
    count(*) FILTER (flag) AS true_count
FROM unnest(['entity_lifecycle', 'daily_diff', 'weekly_diff', 'monthly_diff']) AS names (table_name)
LEFT JOIN {{derived_rows}} USING (table_name)
GROUP BY table_name
