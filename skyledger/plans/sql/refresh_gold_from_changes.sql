WITH changes AS (${silver_change_feed}),
    stored AS (WITH silver AS (FROM silver_observations) FROM (${facts_of_silver})),
    facts AS (WITH silver AS (FROM changes WHERE change_type <> 'update_preimage') FROM (${merged_facts})),
    touched AS (WITH silver AS (FROM changes) SELECT DISTINCT location_key, observation_date FROM (${keyed_silver}))
SELECT daily.*, touched.location_key IS NOT NULL AS refreshed
FROM (${summary_of_facts}) daily
LEFT JOIN touched
    ON touched.location_key = daily.location_key
    AND touched.observation_date IS NOT DISTINCT FROM daily.observation_date
