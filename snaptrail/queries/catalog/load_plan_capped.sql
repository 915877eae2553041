SELECT *
FROM {{load_plan}}
WHERE load_order <= 5
