WITH quarantine AS (FROM quarantined_observations), facts AS (FROM stored_facts),
    batches AS (SELECT batch_id FROM silver_observations
                UNION SELECT batch_id FROM quarantine UNION SELECT batch_id FROM facts)
FROM (${check_results})
