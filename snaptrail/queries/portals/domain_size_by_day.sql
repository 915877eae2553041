SELECT
    day,
    domain,
    len(ids) AS members,
    len(ids) - len(list_intersect(ids, prev_ids)) AS added,
    len(prev_ids) - len(list_intersect(ids, prev_ids)) AS removed
FROM (
    SELECT *, coalesce(lag(ids) OVER (PARTITION BY domain ORDER BY day), ids) AS prev_ids
    FROM {{portal_days}}
)
WHERE domain IN (SELECT domain FROM {{listings}})
