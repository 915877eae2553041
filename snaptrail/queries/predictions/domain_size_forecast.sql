WITH points AS (
    SELECT domain, max(day) OVER () + 30 AS forecast_day, day - forecast_day AS x, count(*) AS y
    FROM {{listings}}
    GROUP BY domain, day
),
fits AS (
    SELECT
        domain,
        forecast_day,
        count(*) AS point_count,
        avg(x) AS mean_x,
        avg(y) AS mean_y,
        (count(*) * sum(x * y) - sum(x) * sum(y)) / (count(*) * sum(x * x) - sum(x) * sum(x))
            AS slope
    FROM points
    GROUP BY ALL
    HAVING point_count >= 2
)
SELECT
    domain,
    point_count,
    round(slope, 6) AS slope_per_day,
    forecast_day,
    round(greatest(mean_y - slope * mean_x, 0), 6) AS forecast_size
FROM fits
