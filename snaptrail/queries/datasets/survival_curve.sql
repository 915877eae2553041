WITH ages AS (
    SELECT
        (coalesce(next_day, day) - first_seen::DATE)::INTEGER AS age_days,
        count(next_day) AS removed,
        count(*) - count(next_day) AS censored
    FROM {{entity_bounds}}
    JOIN {{observed_days}} ON day = last_seen::DATE
    WHERE id IS NOT NULL AND first_seen::DATE > (SELECT min(day) FROM {{recent_rows}})
    GROUP BY age_days
),
exposed AS (
    SELECT
        age_days,
        (sum(removed + censored) OVER (ORDER BY age_days DESC))::BIGINT AS at_risk,
        removed,
        censored
    FROM ages
)
SELECT *, product(1 - removed / at_risk) OVER (ORDER BY age_days) AS survival
FROM exposed
