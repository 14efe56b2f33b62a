-- The daily table with each city's name, once silver is merged into the stored facts.
WITH stored AS (FROM stored_facts), facts AS (${merged_facts})
FROM (${summary_of_facts})
LEFT JOIN (SELECT DISTINCT location_key, name AS city FROM (${keyed_silver})) USING (location_key)
