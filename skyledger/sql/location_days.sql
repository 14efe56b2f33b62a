-- One row per location and readable local day.
SELECT location_key, observation_date, name AS city, country,
    avg(temp_celsius) AS mean_temp,
    round(avg(temp_celsius)::DECIMAL(28, 9), 2) AS rounded_temp,
    min(temp_celsius) AS low,
    max(temp_celsius) AS high,
    sum(precipitation_mm::DECIMAL(28, 9)) AS rain,
    max(wind_speed) AS wind,
    max(gust_speed) AS gust
FROM (${readings})
WHERE observation_date IS NOT NULL
GROUP BY ALL
