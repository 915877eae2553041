WITH entries AS (
    SELECT
        date_trunc('month', snapshot_ts)::DATE AS month,
        unnest(json_extract(if(json_valid(classification), classification, NULL), '$.keywords[*]'))
            AS entry
    FROM dataset_history
)
SELECT
    month,
    translate(trim(entry ->> '$', ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS keyword,
    count(*) AS count_estimate,
    (sum(count(*)) OVER (PARTITION BY month))::BIGINT AS month_total
FROM entries
WHERE json_type(entry) = 'VARCHAR' AND keyword <> ''
GROUP BY month, keyword
QUALIFY count_estimate * 100 >= month_total
