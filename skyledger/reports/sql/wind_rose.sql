SELECT location_key, sector, count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY location_key) AS share,
    avg(wind_speed) AS avg_wind_kph, max(gust_speed) AS max_gust_kph
FROM (
    SELECT *, if(wind_speed = 0, 'calm',
                 ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][1 + round(wind_degree / 45)::INT]) AS sector
    FROM (${readings})
)
GROUP BY location_key, sector
