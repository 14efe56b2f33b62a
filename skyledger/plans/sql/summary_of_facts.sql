-- The daily measures of facts. The cast to nine decimals lets a true half be seen as one.
SELECT location_key, observation_date,
    round(avg(temp_celsius)::DECIMAL(28, 9), 2)::DOUBLE AS avg_temp_celsius,
    max(temp_celsius) AS max_temp_celsius,
    min(temp_celsius) AS min_temp_celsius,
    round(avg(feels_like_celsius)::DECIMAL(28, 9), 2)::DOUBLE AS avg_feels_like_celsius,
    round(avg(humidity)::DECIMAL(28, 9), 2)::DOUBLE AS avg_humidity,
    round(avg(pressure)::DECIMAL(28, 9), 2)::DOUBLE AS avg_pressure_mb,
    round(avg(dew_point)::DECIMAL(28, 9), 2)::DOUBLE AS avg_dew_point_celsius,
    round(avg(wet_bulb)::DECIMAL(28, 9), 2)::DOUBLE AS avg_wet_bulb_celsius,
    round(sum(precipitation_mm::DECIMAL(28, 9)), 2)::DOUBLE AS total_precipitation_mm,
    round(avg(cloud)::DECIMAL(28, 9), 2)::DOUBLE AS avg_cloud_cover_pct,
    max(will_it_rain) AS rained_flag,
    max(will_it_snow) AS snowed_flag,
    round(max(wind_speed)::DECIMAL(28, 9), 2)::DOUBLE AS max_wind_speed_kph,
    round(max(gust_speed)::DECIMAL(28, 9), 2)::DOUBLE AS max_gust_speed_kph,
    round(avg(solar_radiation)::DECIMAL(28, 9), 2)::DOUBLE AS avg_solar_radiation,
    round(max(uv_index)::DECIMAL(28, 9), 2)::DOUBLE AS max_uv_index,
    count(*) AS total_observations
FROM facts
GROUP BY ALL
