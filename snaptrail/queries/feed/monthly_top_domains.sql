WITH totals AS (
    SELECT
        month,
        domain,
        count(*) FILTER (is_added) AS added,
        count(*) FILTER (NOT is_added) AS removed,
        count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
    FROM {{monthly_diff}}
    JOIN {{last_rows}} USING (id)
    GROUP BY month, domain
)
SELECT
    month,
    (row_number() OVER (PARTITION BY month ORDER BY added + removed DESC, domain))::INT AS place,
    * EXCLUDE (month)
FROM totals
WHERE domain IS NOT NULL
QUALIFY place <= 10
