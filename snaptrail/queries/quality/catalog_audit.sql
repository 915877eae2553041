WITH entries AS (
    SELECT
        snapshot_hash,
        snapshot_tag,
        CASE
            WHEN snapshot_tag IS NOT NULL
                AND regexp_full_match(created, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(created AS TIMESTAMP)
        END AS snapshot_ts
    FROM {{long_tags}}
),
sized AS (
    SELECT
        *,
        (SELECT count(*) FROM snapshot_rows WHERE snapshot_hash = entries.snapshot_hash)
            AS source_rows
    FROM entries
)
SELECT
    *,
    CASE
        WHEN snapshot_tag IS NULL THEN 'untagged'
        WHEN snapshot_ts IS NULL THEN 'bad_time'
        WHEN EXISTS (
            FROM entries AS other
            WHERE other.snapshot_ts::DATE = sized.snapshot_ts::DATE
                AND (other.snapshot_ts, other.snapshot_hash)
                    < (sized.snapshot_ts, sized.snapshot_hash)
        ) THEN 'not_first'
        WHEN snapshot_tag IN (SELECT snapshot_tag FROM dataset_history) THEN 'loaded'
        WHEN source_rows = 0 THEN 'empty'
        ELSE 'pending'
    END AS status
FROM sized
