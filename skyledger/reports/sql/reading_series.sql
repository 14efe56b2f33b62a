-- Each reading with the one before and the one after it at its location.
SELECT *,
    lag(last_updated_epoch) OVER series AS previous_epoch, lag(temp_celsius) OVER series AS previous_temp,
    lead(last_updated_epoch) OVER series AS next_epoch, lead(temp_celsius) OVER series AS next_temp
FROM (${readings})
WINDOW series AS (PARTITION BY location_key ORDER BY last_updated_epoch)
