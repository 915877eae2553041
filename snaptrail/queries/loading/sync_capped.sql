SELECT * FROM {{old_loads}}
UNION ALL
SELECT snapshot_hash, snapshot_tag, snapshot_ts, count(*), true
FROM {{load_plan_capped}}
JOIN snapshot_rows USING (snapshot_hash)
GROUP BY ALL
