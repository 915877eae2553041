SELECT * FROM {{old_loads}}
UNION ALL
SELECT snapshot_hash, snapshot_tag, snapshot_ts, count(*), true
FROM {{listed_picks}}
JOIN snapshot_rows USING (snapshot_hash)
WHERE snapshot_tag NOT IN (SELECT snapshot_tag FROM dataset_history)
    AND response_id = (
        SELECT last(response_id ORDER BY fetched_at, response_id) FROM {{good_responses}}
    )
GROUP BY ALL
