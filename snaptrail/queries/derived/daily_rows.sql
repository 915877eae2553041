-- The latest row of each id on each date, and of several the least.
SELECT *
FROM {{ranked_rows}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY snapshot_ts DESC, row_rank) = 1
