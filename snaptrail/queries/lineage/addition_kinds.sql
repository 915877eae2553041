WITH members AS (
    SELECT id, group_id, min(day) AS first_day, list(DISTINCT day) AS days
    FROM {{republish_groups}}
    JOIN {{recent_rows}} USING (id)
    GROUP BY ALL
)
SELECT
    day::DATE AS day,
    added.id,
    added.group_id,
    CASE
        WHEN added.first_day < day THEN 'return'
        WHEN count(older.id) = 0 THEN 'news'
        WHEN bool_or(list_contains(older.days, day::DATE)) THEN 'copy'
        ELSE 'replacement'
    END AS kind
FROM {{stream_daily_diff}} AS changes
JOIN members AS added USING (id)
LEFT JOIN members AS older ON older.group_id = added.group_id AND older.first_day < day
WHERE is_added
GROUP BY changes.day, added.id, added.group_id, added.first_day
