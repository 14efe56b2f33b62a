SELECT location_key, name AS city, region, country, latitude, longitude, timezone_id
FROM (${readings})
QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY last_updated_epoch DESC) = 1
