WITH candidates AS (FROM silver_observations UNION ALL FROM (${valid_bronze})) FROM (${newest_readings})
