WITH numbered AS (
    SELECT domain, id, snapshot_ts::DATE AS day, dense_rank() OVER (ORDER BY day) AS day_no
    FROM dataset_history
),
sides AS (
    SELECT domain, id, day_no, day_no - 1 AS other_no, true AS is_current FROM numbered
    UNION ALL
    SELECT domain, id, day_no + 1, day_no + 1, false FROM numbered
)
SELECT day::TIMESTAMP AS day, domain, id, is_current OR domain IS NULL OR id IS NULL AS is_added
FROM sides
JOIN (SELECT DISTINCT day_no, day FROM numbered) USING (day_no)
WHERE day_no > 1 AND NOT EXISTS (
    FROM numbered AS other
    WHERE other.day_no = sides.other_no AND other.domain = sides.domain AND other.id = sides.id
)
