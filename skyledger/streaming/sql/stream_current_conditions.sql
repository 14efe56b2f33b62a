SELECT DISTINCT ON (location_key) md5(name || '||' || region || '||' || country) AS location_key, name AS city,
    last_updated_epoch, temp_celsius, humidity, wind_speed, precipitation_mm, condition, batch_id
FROM (${valid_bronze})
ORDER BY last_updated_epoch DESC, ingestion_timestamp DESC, batch_id DESC, localtime_epoch DESC NULLS LAST,
    temp_celsius DESC, humidity DESC, wind_speed DESC, precipitation_mm DESC, condition DESC
