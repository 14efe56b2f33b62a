WITH RECURSIVE wet AS (
    SELECT *, row_number() OVER (ORDER BY observation_date, location_key) AS id FROM (${location_days}) WHERE rain >= 5
),
links AS (
    SELECT a.id AS a, b.id AS b
    FROM (${location_distances})
    JOIN wet a ON a.location_key = here
    JOIN wet b ON b.location_key = there AND abs(a.observation_date - b.observation_date) <= 1
    WHERE km <= 30
),
reach AS (
    SELECT a AS id, a AS origin FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT b, origin FROM reach JOIN links ON a = id AND b > origin
)
SELECT min(observation_date) AS start_date, arg_min(location_key, id) AS first_location_key,
    max(observation_date) AS end_date,
    count(*) AS wet_days, count(DISTINCT location_key) AS locations, sum(rain)::DOUBLE AS total_rain_mm
FROM wet JOIN (SELECT id, min(origin) AS origin FROM reach GROUP BY id) USING (id)
GROUP BY origin
