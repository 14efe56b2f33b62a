SELECT location_key, observation_date, city, country, rounded_temp::DOUBLE AS avg_temp_celsius,
    low AS min_temp_celsius, high AS max_temp_celsius
FROM (${location_days})
