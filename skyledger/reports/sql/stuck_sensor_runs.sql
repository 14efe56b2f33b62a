SELECT location_key, min(last_updated_epoch) AS from_epoch, max(last_updated_epoch) AS to_epoch,
    count(*) AS readings, temp_celsius
FROM (
    SELECT *, row_number() OVER (PARTITION BY location_key ORDER BY last_updated_epoch)
        - row_number() OVER (PARTITION BY location_key, temp_celsius ORDER BY last_updated_epoch) AS run
    FROM (${readings})
)
GROUP BY location_key, temp_celsius, run
HAVING readings >= 4 AND to_epoch - from_epoch >= 21600
