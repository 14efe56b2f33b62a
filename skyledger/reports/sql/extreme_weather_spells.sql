WITH daily AS (${location_days}),
extreme AS (
    SELECT location_key, observation_date, 'heat' AS kind, high AS figure FROM daily WHERE high >= 30
    UNION ALL SELECT location_key, observation_date, 'frost', low FROM daily WHERE low < 0
    UNION ALL SELECT location_key, observation_date, 'heavy_rain', rain::DOUBLE FROM daily WHERE rain >= 10
    UNION ALL SELECT location_key, observation_date, 'gale', gust FROM daily WHERE gust >= 62
)
SELECT location_key, kind, min(observation_date) AS start_date, max(observation_date) AS end_date, count(*) AS days,
    if(kind = 'frost', min(figure), max(figure)) AS peak_value
FROM (
    SELECT *,
        observation_date - (row_number() OVER (PARTITION BY location_key, kind ORDER BY observation_date))::INT AS spell
    FROM extreme
)
GROUP BY location_key, kind, spell
