-- Every id on every observed day, with its sightings so far and the length of the absence that
-- follows the last of them.
SELECT *, count(*) FILTER (copies = 0) OVER (PARTITION BY id, sightings) AS days_away
FROM (
    SELECT *, count(*) FILTER (copies > 0) OVER (PARTITION BY id ORDER BY day) AS sightings
    FROM {{attendance}}
    WHERE id IS NOT NULL
)
