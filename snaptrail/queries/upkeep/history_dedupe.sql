WITH first_loads AS (
    FROM {{ranked_rows}}
    QUALIFY rank() OVER (
        PARTITION BY day ORDER BY snapshot_ts, snapshot_hash, snapshot_tag DESC
    ) = 1
)
SELECT * EXCLUDE (day, row_rank)
FROM first_loads
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY updated_at DESC NULLS LAST, row_rank) = 1
