WITH silver AS (FROM silver_observations) FROM (${facts_of_silver})
