WITH loaded AS {{incremental_sync}},
old AS {{stream_period_diff}},
new AS (WITH dataset_history AS (FROM loaded) FROM {{stream_period_diff}})
SELECT grain, period_start, id, old.is_added AS old_is_added, new.is_added AS new_is_added
FROM old
FULL JOIN new USING (grain, period_start, id)
WHERE old.is_added IS DISTINCT FROM new.is_added
