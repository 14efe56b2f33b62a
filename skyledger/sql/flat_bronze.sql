-- Bronze as silver's 37 columns.
SELECT
    b.current.temp_c AS temp_celsius,
    b.current.feelslike_c AS feels_like_celsius,
    b.current.humidity AS humidity,
    b.current.cloud AS cloud,
    b.current.uv AS uv_index,
    b.current.vis_km AS visibility,
    b.current.condition.text AS condition,
    b.current.condition.code AS condition_code,
    b.current.precip_mm AS precipitation_mm,
    b.current.chance_of_rain AS chances_of_rain,
    b.current.will_it_rain AS will_it_rain,
    b.current.chance_of_snow AS chances_of_snow,
    b.current.will_it_snow AS will_it_snow,
    b.current.wind_dir AS wind_direction,
    b.current.wind_degree AS wind_degree,
    b.current.wind_kph AS wind_speed,
    b.current.gust_kph AS gust_speed,
    b.current.pressure_mb AS pressure,
    b.current.dewpoint_c AS dew_point,
    b.current.wetbulb_c AS wet_bulb,
    b.current.diff_rad AS solar_radiation,
    b.current.dni AS direct_normal_irradiance,
    b.current.gti AS global_total_irradiance,
    b.current.short_rad AS solar_shortwave_radiation,
    b.current.last_updated AS last_updated,
    b.current.last_updated_epoch AS last_updated_epoch,
    b.location.country AS country,
    b.location.lat AS latitude,
    b.location.localtime AS "localtime",
    b.location.localtime_epoch AS localtime_epoch,
    b.location.lon AS longitude,
    b.location.name AS name,
    b.location.region AS region,
    b.location.tz_id AS timezone_id,
    ingestion_timestamp,
    batch_id,
    source_system
FROM bronze_observations b
