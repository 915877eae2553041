WITH days AS (
    SELECT day, row_number() OVER by_day AS day_no, lead(day) OVER by_day AS next_day
    FROM (SELECT DISTINCT snapshot_ts::DATE AS day FROM dataset_history)
    WINDOW by_day AS (ORDER BY day)
),
chosen AS (
    SELECT
        struct_pack(
            id, domain, name, description, updated_at, created_at, resource, classification,
            metadata, permalink, link, owner
        ) AS payload,
        days.*
    FROM {{daily_rows}}
    JOIN days USING (day)
),
versions AS (
    SELECT payload, min(day) AS valid_from, last(next_day ORDER BY day) AS valid_to
    FROM (
        SELECT *, day_no - row_number() OVER (PARTITION BY payload ORDER BY day) AS run FROM chosen
    )
    GROUP BY payload, run
)
SELECT
    payload.*,
    (row_number() OVER (PARTITION BY payload.id ORDER BY valid_from))::INTEGER AS version_no,
    valid_from,
    valid_to
FROM versions
