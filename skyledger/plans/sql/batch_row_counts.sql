WITH batches AS (
    SELECT batch_id FROM bronze_observations
    UNION SELECT batch_id FROM silver_observations
    UNION SELECT batch_id FROM quarantined_observations
    UNION SELECT batch_id FROM stored_facts
)
SELECT batch_id,
    (SELECT count(*) FROM bronze_observations WHERE batch_id = batches.batch_id) AS bronze_count,
    (SELECT count(*) FROM silver_observations WHERE batch_id = batches.batch_id) AS silver_count,
    (SELECT count(*) FROM quarantined_observations WHERE batch_id = batches.batch_id) AS quarantine_count,
    (SELECT count(*) FROM stored_facts WHERE batch_id = batches.batch_id) AS gold_fact_count
FROM batches
