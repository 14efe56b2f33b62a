SELECT name, count(DISTINCT (region, country)) AS places, count(DISTINCT country) AS countries,
    count(*) FILTER (place = 2) AS colliding_keys, count(*) FILTER (place > 1) AS lost_readings
FROM (
    SELECT *, row_number() OVER (PARTITION BY name, last_updated_epoch) AS place
    FROM (SELECT DISTINCT name, last_updated_epoch, region, country FROM (${valid_bronze}))
)
GROUP BY name
HAVING colliding_keys > 0
