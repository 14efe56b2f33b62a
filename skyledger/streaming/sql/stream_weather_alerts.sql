SELECT location_key, window_start, count(*) AS readings, sum(precipitation_mm::DECIMAL(28, 9))::DOUBLE AS rain_mm,
    max(gust_speed) AS peak_gust_kph, rain_mm >= 20 AS rain_alert, peak_gust_kph >= 62 AS wind_alert
FROM (SELECT *, to_timestamp((floor(last_updated_epoch / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start
      FROM (${readings}))
GROUP BY location_key, window_start
HAVING rain_alert OR wind_alert
