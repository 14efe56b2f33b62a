SELECT location_key, last_updated_epoch, temp_celsius, previous_temp, next_temp
FROM (
    SELECT *, (temp_celsius - previous_temp)::DECIMAL(28, 9) AS rise, (temp_celsius - next_temp)::DECIMAL(28, 9) AS fall
    FROM (${reading_series})
)
WHERE last_updated_epoch - previous_epoch <= 86400 AND next_epoch - last_updated_epoch <= 86400
    AND ((rise > 15 AND fall > 15) OR (rise < -15 AND fall < -15))
