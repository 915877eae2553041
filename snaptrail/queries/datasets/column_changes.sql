WITH listed AS (
    SELECT id, day, json_extract(asset, '$.columns[*]') AS entries
    FROM (SELECT *, if(json_valid(resource), resource, NULL) AS asset FROM {{ranked_rows}})
    WHERE id IS NOT NULL
        AND snapshot_ts > TIMESTAMP '2022-01-01'
        AND json_type(asset, '$.columns') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY snapshot_ts DESC, row_rank) = 1
),
dated AS (
    SELECT *, lag(day) OVER by_day AS prev_day, lead(day) OVER by_day AS next_day
    FROM listed
    WINDOW by_day AS (PARTITION BY id ORDER BY day)
),
typed AS (
    SELECT id, day, prev_day, next_day, entry ->> 'name' AS column_name, entry ->> 'type' AS type
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM dated)
    WHERE column_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, day, column_name ORDER BY place) = 1
),
old AS (SELECT id, next_day AS day, column_name, type FROM typed WHERE next_day IS NOT NULL),
new AS (SELECT id, day, column_name, type FROM typed WHERE prev_day IS NOT NULL)
SELECT
    id,
    day,
    column_name,
    CASE
        WHEN old.id IS NULL THEN 'added'
        WHEN new.id IS NULL THEN 'dropped'
        ELSE 'retyped'
    END AS change,
    old.type AS old_type,
    new.type AS new_type
FROM old
FULL JOIN new USING (id, day, column_name)
WHERE change <> 'retyped' OR old.type IS DISTINCT FROM new.type
