WITH layers AS (
    SELECT batch_id FROM silver_observations
    UNION ALL SELECT batch_id FROM quarantined_observations
    UNION ALL SELECT batch_id FROM stored_facts
),
batches AS (SELECT batch_id, count(*) AS stored_rows FROM layers GROUP BY ALL),
checked AS (
    SELECT batch_id FROM quality_log WHERE check_name = 'quarantine_record_check'
    INTERSECT SELECT batch_id FROM quality_log WHERE check_name = 'fact_uniqueness_check'
),
problems AS (
    SELECT batch_id,
        CASE WHEN batch_id NOT IN (SELECT batch_id FROM run_log) THEN 'never_logged'
             WHEN batch_id NOT IN (SELECT batch_id FROM run_log WHERE status = 'SUCCESS') THEN 'never_succeeded'
             WHEN batch_id NOT IN (FROM checked) THEN 'check_missing' END AS problem,
        stored_rows,
        (SELECT count(*) FROM run_log WHERE batch_id = batches.batch_id) AS runs
    FROM batches
)
FROM problems WHERE problem IS NOT NULL
