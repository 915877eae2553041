-- The three shares by which portals are clustered.
WITH days AS {{observed_days}},
spans AS (
    SELECT domain, min(day_no) AS first_no, max(day_no) AS last_no, count(*) AS days_present
    FROM {{listings}}
    JOIN days USING (day)
    GROUP BY domain, id
)
SELECT
    domain,
    count(*) FILTER (first_no > 1) / count(*) AS new_share,
    count(*) FILTER (last_no < (SELECT count(*) FROM days)) / count(*) AS gone_share,
    count(*) FILTER (days_present <= last_no - first_no) / count(*) AS gap_share
FROM spans
GROUP BY domain
