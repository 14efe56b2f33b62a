WITH wet AS (
    SELECT *,
        last_updated_epoch - lag(last_updated_epoch) OVER (PARTITION BY location_key ORDER BY last_updated_epoch)
            AS pause
    FROM (${readings})
    WHERE precipitation_mm > 0
)
SELECT location_key, min(last_updated_epoch) AS start_epoch, max(last_updated_epoch) AS end_epoch, count(*) AS readings,
    sum(precipitation_mm::DECIMAL(28, 9))::DOUBLE AS total_mm, max(precipitation_mm) AS peak_mm
FROM (SELECT *, count(*) FILTER (pause > 25200)
          OVER (PARTITION BY location_key ORDER BY last_updated_epoch) AS event_no FROM wet)
GROUP BY location_key, event_no
