WITH sightings AS (
    SELECT
        *,
        lead(day) OVER later AS back_on,
        lead(day_no) OVER later AS back_no,
        lead(ids, 1, []) OVER later AS back_ids
    FROM {{portal_days}}
    WHERE is_present
    WINDOW later AS (PARTITION BY domain ORDER BY day)
)
SELECT
    domain,
    next_day AS down_from,
    back_on,
    coalesce(back_no - 1, (SELECT count(*) FROM {{observed_days}})) - day_no AS days_down,
    len(ids) AS datasets_before,
    len(list_intersect(ids, back_ids)) AS datasets_back
FROM sightings
WHERE next_day IS DISTINCT FROM back_on
