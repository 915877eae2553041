WITH RECURSIVE titles AS (
    SELECT DISTINCT
        id,
        domain,
        translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS title
    FROM dataset_history
    WHERE id IS NOT NULL
),
reach (id, other) AS (
    SELECT id, id FROM titles
    UNION
    SELECT reach.id, twin.id
    FROM reach
    JOIN titles ON titles.id = reach.other AND titles.title <> ''
    JOIN titles AS twin USING (domain, title)
)
SELECT
    id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    first(id) OVER (PARTITION BY group_id ORDER BY snapshot_ts DESC, id) AS current_id
FROM (SELECT id, min(other) AS group_id FROM reach GROUP BY id)
JOIN {{last_rows}} USING (id)
