-- The rows of stored after the facts of silver are merged into them.
WITH incoming AS (${facts_of_silver})
SELECT incoming.* FROM incoming LEFT JOIN stored USING (location_key, observation_epoch)
UNION ALL
FROM stored ANTI JOIN incoming USING (location_key, observation_epoch)
