WITH observations AS (
    SELECT * REPLACE (
        coalesce(solar_radiation, 0) AS solar_radiation,
        coalesce(direct_normal_irradiance, 0) AS direct_normal_irradiance,
        coalesce(global_total_irradiance, 0) AS global_total_irradiance,
        coalesce(solar_shortwave_radiation, 0) AS solar_shortwave_radiation)
    FROM quarantined_observations
),
candidates AS (SELECT * EXCLUDE (broken) FROM (${rule_checks}) WHERE len(broken) = 0)
SELECT name, last_updated_epoch, kept.batch_id, kept.temp_celsius,
    if(stored.batch_id IS NULL, 'released', 'already_present') AS outcome, rows_cleared
FROM (${newest_readings}) kept
JOIN (SELECT name, last_updated_epoch, count(*) AS rows_cleared FROM candidates GROUP BY ALL)
    USING (name, last_updated_epoch)
LEFT JOIN silver_observations stored USING (name, last_updated_epoch)
