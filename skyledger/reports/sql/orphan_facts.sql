SELECT dimension_name, missing_key, count(*) AS fact_rows,
    min(observation_epoch) AS first_epoch, max(observation_epoch) AS last_epoch
FROM (
    SELECT 'dim_location' AS dimension_name, location_key AS missing_key, observation_epoch
    FROM stored_facts ANTI JOIN (${readings}) USING (location_key)
    UNION ALL
    SELECT 'dim_weather_condition', condition_code::VARCHAR, observation_epoch
    FROM stored_facts ANTI JOIN silver_observations USING (condition_code)
)
GROUP BY ALL
