-- Silver after the newest of the candidates replace or join its rows.
WITH winners AS (${newest_readings})
FROM winners
UNION ALL
FROM silver_observations ANTI JOIN winners USING (name, last_updated_epoch)
