-- One row per entry of the forecast and history reports.
SELECT endpoint, ingestion_timestamp, location.name, location.country,
    md5(location.name || '||' || location.region || '||' || location.country) AS location_key,
    if(regexp_full_match(entry.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(entry.date AS DATE), NULL)
        AS observation_date,
    entry.day AS figures
FROM (SELECT *, unnest(forecast.forecastday) AS entry FROM bronze_day_reports)
