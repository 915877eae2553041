SELECT DISTINCT *
FROM {{daily_diff}}
WHERE id IS NOT NULL
