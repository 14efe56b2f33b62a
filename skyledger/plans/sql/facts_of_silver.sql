-- One fact per row of silver.
SELECT location_key, condition_code, last_updated_epoch AS observation_epoch, observation_date,
    observation_timestamp, temp_celsius, feels_like_celsius, humidity, cloud, visibility, chances_of_rain,
    chances_of_snow, will_it_rain, will_it_snow, dew_point, solar_radiation, direct_normal_irradiance,
    global_total_irradiance, solar_shortwave_radiation, wet_bulb, wind_degree, gust_speed, precipitation_mm,
    wind_speed, wind_direction, pressure, uv_index, batch_id, ingestion_timestamp
FROM (${keyed_silver})
