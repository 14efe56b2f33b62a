WITH days AS (
    SELECT md5(r.location.name || '||' || r.location.region || '||' || r.location.country) AS location_key,
        r.location.country AS country, ingestion_timestamp, unnest(r.forecast.forecastday) AS entry
    FROM bronze_day_reports r
    WHERE endpoint = 'forecast.json'
),
forecasts AS (
    SELECT location_key, country, item.time_epoch AS hour_epoch, item.temp_c AS forecast_temp,
        6 * floor((item.time_epoch - floor(epoch(ingestion_timestamp))) / 21600)::BIGINT AS lead_hours
    FROM (SELECT *, unnest(entry.hour) AS item FROM days)
    WHERE item.temp_c IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY location_key, hour_epoch, lead_hours ORDER BY ingestion_timestamp DESC, forecast_temp DESC)
),
verified AS (
    SELECT f.*, if(hour_epoch = last_updated_epoch, r.temp_celsius, r.temp_celsius
        + (next_temp - r.temp_celsius) * (hour_epoch - last_updated_epoch) / (next_epoch - last_updated_epoch)) AS temp_celsius
    FROM forecasts f ASOF JOIN (${reading_series}) r ON f.location_key = r.location_key AND hour_epoch >= last_updated_epoch
    WHERE hour_epoch = last_updated_epoch OR next_epoch - last_updated_epoch <= 46800
)
SELECT country, lead_hours, count(*) AS forecasts, avg(forecast_temp - temp_celsius) AS bias,
    avg(abs(forecast_temp - temp_celsius)) AS mae, sqrt(avg((forecast_temp - temp_celsius) ** 2)) AS rmse
FROM verified
GROUP BY ALL
