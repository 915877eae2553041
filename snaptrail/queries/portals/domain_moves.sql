WITH listings AS {{listings}},
homes AS (
    SELECT
        id,
        day,
        list(domain) AS now,
        lag(list(domain)) OVER (PARTITION BY id ORDER BY day) AS before
    FROM listings
    GROUP BY id, day
),
lost AS (SELECT id, day, unnest([d FOR d IN before IF d NOT IN now]) AS from_domain FROM homes),
gained AS (SELECT id, day, unnest([d FOR d IN now IF d NOT IN before]) AS to_domain FROM homes),
moves AS (
    SELECT day, from_domain, to_domain, count(*) AS datasets
    FROM lost JOIN gained USING (id, day)
    GROUP BY ALL
)
SELECT *, NOT EXISTS (FROM listings WHERE day = moves.day AND domain = from_domain) AS source_gone
FROM moves
