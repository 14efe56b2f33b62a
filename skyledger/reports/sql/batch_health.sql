WITH latest AS (
    SELECT batch_id, count(*) OVER (PARTITION BY batch_id) AS runs, status, bronze_count, silver_count, gold_fact_count,
        execution_timestamp
    FROM run_log
    QUALIFY row_number() OVER (
        PARTITION BY batch_id
        ORDER BY execution_timestamp DESC, status DESC, bronze_count DESC, silver_count DESC, gold_fact_count DESC) = 1
),
checks AS (
    SELECT batch_id, first(failed_records ORDER BY execution_timestamp DESC, failed_records DESC) AS quarantine_count
    FROM quality_log
    WHERE check_name = 'quarantine_record_check'
    GROUP BY batch_id
),
ingested AS (
    SELECT batch_id, max(ingestion_timestamp) AS ingested_at
    FROM (FROM silver_observations UNION ALL BY NAME FROM quarantined_observations UNION ALL BY NAME FROM stored_facts)
    GROUP BY batch_id
)
SELECT *, (epoch_us(execution_timestamp) - epoch_us(ingested_at)) / 1e6 AS latency_seconds
FROM latest LEFT JOIN checks USING (batch_id) LEFT JOIN ingested USING (batch_id)
