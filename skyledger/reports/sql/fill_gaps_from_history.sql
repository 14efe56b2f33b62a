WITH daily AS (${location_days})
SELECT location_key, observation_date, 'observed' AS source, low AS min_temp_celsius, high AS max_temp_celsius,
    rain::DOUBLE AS total_precipitation_mm
FROM daily
UNION ALL
SELECT location_key, observation_date, 'history', figures.mintemp_c, figures.maxtemp_c, figures.totalprecip_mm
FROM (${reported_days}) ANTI JOIN daily USING (location_key, observation_date)
WHERE endpoint = 'history.json' AND location_key IS NOT NULL AND observation_date IS NOT NULL AND figures IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_key, observation_date
    ORDER BY ingestion_timestamp DESC, figures.mintemp_c DESC NULLS LAST, figures.maxtemp_c DESC NULLS LAST,
        figures.totalprecip_mm DESC NULLS LAST) = 1
