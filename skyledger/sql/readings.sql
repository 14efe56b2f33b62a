-- The stored silver readings with their location key and local day.
WITH silver AS (FROM silver_observations) FROM (${keyed_silver})
