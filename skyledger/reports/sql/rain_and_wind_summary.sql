SELECT location_key, name AS city, country,
    round(sum(precipitation_mm::DECIMAL(28, 9)), 2)::DOUBLE AS cumulative_rain_mm,
    round(max(wind_speed)::DECIMAL(28, 9), 2)::DOUBLE AS peak_wind_kph,
    count(DISTINCT observation_date) AS days
FROM (${readings})
GROUP BY ALL
