WITH silver AS (FROM silver_observations), stored AS (FROM stored_facts) FROM (${merged_facts})
