WITH batches AS (SELECT batch_id FROM bronze_observations ORDER BY ingestion_timestamp DESC, batch_id DESC LIMIT 1),
    quarantine AS (
        SELECT batch_id FROM quarantined_observations UNION ALL SELECT batch_id FROM (${quarantine_invalid_records})
    ),
    silver AS (${bronze_to_silver}),
    stored AS (FROM stored_facts),
    facts AS (${merged_facts})
SELECT check_name, target_table, status, failed_records, batch_id,
    (SELECT count(*) FROM bronze_observations SEMI JOIN batches USING (batch_id)) AS bronze_count,
    (SELECT count(*) FROM silver SEMI JOIN batches USING (batch_id)) AS silver_count,
    (SELECT count(*) FROM facts SEMI JOIN batches USING (batch_id)) AS gold_fact_count,
    'SUCCESS' AS run_status
FROM (${check_results})
