WITH silver AS (FROM silver_observations), facts AS (${facts_of_silver}) FROM (${summary_of_facts})
