SELECT country, least(chances_of_rain // 10, 9) * 10 AS chance_band,
    count(*) AS cases, count(*) FILTER (wet) AS wet_cases,
    avg(chances_of_rain / 100) AS mean_chance, avg((chances_of_rain / 100 - wet::INT) ** 2) AS brier_score
FROM (
    SELECT *, bool_or(precipitation_mm > 0) OVER (
        PARTITION BY location_key ORDER BY last_updated_epoch RANGE BETWEEN 1 FOLLOWING AND 21600 FOLLOWING) AS wet
    FROM (${readings})
)
WHERE wet IS NOT NULL
GROUP BY ALL
