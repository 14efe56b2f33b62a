WITH latest AS (
    SELECT location_key, observation_date, figures.avgtemp_c,
        observation_date - make_timestamp(epoch_us(ingestion_timestamp))::DATE AS lead_days
    FROM (${reported_days})
    WHERE endpoint = 'forecast.json' AND figures.avgtemp_c IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_key, observation_date, lead_days
        ORDER BY ingestion_timestamp DESC, figures.avgtemp_c DESC) = 1
)
SELECT country, lead_days, count(*) AS forecasts, avg(avgtemp_c - mean_temp) AS bias,
    avg(abs(avgtemp_c - mean_temp)) AS mae,
    sqrt(avg((avgtemp_c - mean_temp) ** 2)) AS rmse
FROM latest JOIN (${location_days}) USING (location_key, observation_date)
GROUP BY ALL
