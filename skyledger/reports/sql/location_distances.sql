-- The distance between locations less than half a degree of latitude apart, each with itself too.
WITH places AS (${dim_location})
SELECT a.location_key AS here, b.location_key AS there,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(a.latitude - b.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * sin(radians(a.longitude - b.longitude) / 2) ** 2))) AS km
FROM places a JOIN places b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
