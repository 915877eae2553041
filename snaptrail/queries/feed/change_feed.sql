SELECT
    changes.*,
    domain,
    name,
    description,
    permalink,
    snapshot_ts = (SELECT max(snapshot_ts) FROM dataset_history) AS exists_in_latest
FROM (FROM {{stream_period_diff}} UNION ALL SELECT 'day', * FROM {{stream_daily_diff}}) AS changes
JOIN {{last_rows}} USING (id)
