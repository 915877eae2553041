SELECT *, coalesce(members * 100 < baseline * 95, false) AS is_short
FROM (
    SELECT
        *,
        median(members) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
    FROM (SELECT day, count(DISTINCT id) AS members FROM {{recent_rows}} GROUP BY day)
)
