WITH docs AS (${payload_docs}), nodes AS (${json_nodes})
SELECT
    payload_id,
    batch_id,
    any_value(number) FILTER (path = 'current.temp_c') AS temp_celsius,
    any_value(number) FILTER (path = 'current.feelslike_c') AS feels_like_celsius,
    any_value(whole) FILTER (path = 'current.humidity') AS humidity,
    any_value(whole) FILTER (path = 'current.cloud') AS cloud,
    any_value(number) FILTER (path = 'current.uv') AS uv_index,
    any_value(number) FILTER (path = 'current.vis_km') AS visibility,
    any_value(text) FILTER (path = 'current.condition.text') AS condition,
    any_value(whole) FILTER (path = 'current.condition.code') AS condition_code,
    any_value(number) FILTER (path = 'current.precip_mm') AS precipitation_mm,
    any_value(whole) FILTER (path = 'current.chance_of_rain') AS chances_of_rain,
    any_value(whole) FILTER (path = 'current.will_it_rain') AS will_it_rain,
    any_value(whole) FILTER (path = 'current.chance_of_snow') AS chances_of_snow,
    any_value(whole) FILTER (path = 'current.will_it_snow') AS will_it_snow,
    any_value(text) FILTER (path = 'current.wind_dir') AS wind_direction,
    any_value(whole) FILTER (path = 'current.wind_degree') AS wind_degree,
    any_value(number) FILTER (path = 'current.wind_kph') AS wind_speed,
    any_value(number) FILTER (path = 'current.gust_kph') AS gust_speed,
    any_value(number) FILTER (path = 'current.pressure_mb') AS pressure,
    any_value(number) FILTER (path = 'current.dewpoint_c') AS dew_point,
    any_value(number) FILTER (path = 'current.wetbulb_c') AS wet_bulb,
    any_value(number) FILTER (path = 'current.diff_rad') AS solar_radiation,
    any_value(number) FILTER (path = 'current.dni') AS direct_normal_irradiance,
    any_value(number) FILTER (path = 'current.gti') AS global_total_irradiance,
    any_value(number) FILTER (path = 'current.short_rad') AS solar_shortwave_radiation,
    any_value(text) FILTER (path = 'current.last_updated') AS last_updated,
    any_value(whole) FILTER (path = 'current.last_updated_epoch') AS last_updated_epoch,
    any_value(text) FILTER (path = 'location.country') AS country,
    any_value(number) FILTER (path = 'location.lat') AS latitude,
    any_value(text) FILTER (path = 'location.localtime') AS "localtime",
    any_value(whole) FILTER (path = 'location.localtime_epoch') AS localtime_epoch,
    any_value(number) FILTER (path = 'location.lon') AS longitude,
    any_value(text) FILTER (path = 'location.name') AS name,
    any_value(text) FILTER (path = 'location.region') AS region,
    any_value(text) FILTER (path = 'location.tz_id') AS timezone_id
FROM docs LEFT JOIN nodes USING (id)
GROUP BY ALL
