SELECT day, id, is_added
FROM (SELECT *, copies > 0 OR (sightings > 0 AND days_away < 3) AS is_added FROM {{absences}})
QUALIFY is_added <> lag(is_added) OVER (PARTITION BY id ORDER BY day)
