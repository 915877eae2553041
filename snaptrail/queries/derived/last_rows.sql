-- The latest row of each id, and of several the least.
SELECT *
FROM {{ranked_rows}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC, row_rank) = 1
