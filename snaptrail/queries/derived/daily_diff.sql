SELECT day::TIMESTAMP AS day, id, id IS NULL OR copies > 0 AS is_added
FROM (
    SELECT *, unnest(range(copies + prev_copies))
    FROM {{attendance}}
    WHERE day_no > 1 AND (id IS NULL OR copies = 0 OR prev_copies = 0)
)
