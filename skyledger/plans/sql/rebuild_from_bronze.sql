WITH candidates AS (${valid_bronze}), silver AS (${newest_readings}), facts AS (${facts_of_silver})
FROM (${summary_of_facts})
JOIN (SELECT DISTINCT location_key, name AS city, country FROM (${keyed_silver})) USING (location_key)
