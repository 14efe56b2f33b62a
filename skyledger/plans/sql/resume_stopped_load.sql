WITH checked AS (${checked_bronze}),
    valid AS (SELECT * EXCLUDE (broken) FROM checked WHERE len(broken) = 0),
    stored AS (
        WITH candidates AS (FROM valid WHERE ingestion_timestamp < TIMESTAMPTZ '2024-04-23 00:00:00+00'),
            silver AS (${newest_readings})
        FROM (${facts_of_silver})
    ),
    silver AS (WITH candidates AS (FROM valid) FROM (${newest_readings})),
    facts AS (${merged_facts})
SELECT batch_id, count(*) AS bronze_count, count(*) FILTER (len(broken) > 0) AS quarantine_count,
    (SELECT count(*) FROM silver WHERE silver.batch_id = checked.batch_id) AS silver_count,
    (SELECT count(*) FROM facts WHERE facts.batch_id = checked.batch_id) AS gold_fact_count
FROM checked
GROUP BY batch_id
