-- The ids that get a removal risk, and whether the history's last day lacks them.
WITH days AS (SELECT DISTINCT id, snapshot_ts::DATE AS day FROM dataset_history)
SELECT id, max(day) < (SELECT max(day) FROM days) AS was_removed
FROM days
WHERE id IS NOT NULL
GROUP BY id
HAVING bool_or(day = (SELECT max(day) FROM days WHERE day < DATE '2022-03-01'))
