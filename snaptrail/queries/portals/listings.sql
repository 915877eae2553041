-- The ids that each portal listed on each observed day.
SELECT DISTINCT day, domain, id
FROM {{recent_rows}}
WHERE domain IS NOT NULL AND id IS NOT NULL
