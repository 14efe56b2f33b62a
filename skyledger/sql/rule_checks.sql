-- The rows of observations, each with the rules it breaks.
SELECT *, list_sort(list_filter([
    if(temp_celsius IS NOT NULL, NULL, 'temp_celsius'),
    if(humidity BETWEEN 0 AND 100, NULL, 'humidity'),
    if(cloud BETWEEN 0 AND 100, NULL, 'cloud'),
    if(uv_index >= 0, NULL, 'uv_index'),
    if(visibility >= 0, NULL, 'visibility'),
    if(condition IS NOT NULL, NULL, 'condition'),
    if(condition_code IS NOT NULL, NULL, 'condition_code'),
    if(precipitation_mm >= 0, NULL, 'precipitation_mm'),
    if(chances_of_rain BETWEEN 0 AND 100, NULL, 'chances_of_rain'),
    if(will_it_rain IN (0, 1), NULL, 'will_it_rain'),
    if(chances_of_snow BETWEEN 0 AND 100, NULL, 'chances_of_snow'),
    if(will_it_snow IN (0, 1), NULL, 'will_it_snow'),
    if(wind_direction IS NOT NULL, NULL, 'wind_direction'),
    if(wind_degree BETWEEN 0 AND 360, NULL, 'wind_degree'),
    if(wind_speed >= 0, NULL, 'wind_speed'),
    if(gust_speed >= 0, NULL, 'gust_speed'),
    if(pressure > 0, NULL, 'pressure'),
    if(dew_point IS NOT NULL, NULL, 'dew_point'),
    if(wet_bulb IS NOT NULL, NULL, 'wet_bulb'),
    if(solar_radiation >= 0, NULL, 'solar_radiation'),
    if(direct_normal_irradiance >= 0, NULL, 'direct_normal_irradiance'),
    if(global_total_irradiance >= 0, NULL, 'global_total_irradiance'),
    if(solar_shortwave_radiation >= 0, NULL, 'solar_shortwave_radiation'),
    if(last_updated IS NOT NULL, NULL, 'last_updated'),
    if(last_updated_epoch IS NOT NULL, NULL, 'last_updated_epoch'),
    if(country IS NOT NULL, NULL, 'country'),
    if(latitude BETWEEN -90 AND 90, NULL, 'latitude'),
    if(longitude BETWEEN -180 AND 180, NULL, 'longitude'),
    if(name IS NOT NULL, NULL, 'name'),
    if(region IS NOT NULL, NULL, 'region'),
    if(timezone_id IS NOT NULL, NULL, 'timezone_id'),
    if(ingestion_timestamp IS NOT NULL, NULL, 'ingestion_timestamp'),
    if(batch_id IS NOT NULL, NULL, 'batch_id'),
    if(source_system IS NOT NULL, NULL, 'source_system')
], lambda rule: rule IS NOT NULL)) AS broken
FROM observations
