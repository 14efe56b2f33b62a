-- Both checks for each of the batches, over quarantine and facts, apart from the time of the run.
SELECT batch_id, check_name, target_table, if(failed_records = 0, 'PASSED', 'FAILED') AS status, failed_records
FROM (
    SELECT batch_id, 'quarantine_record_check' AS check_name, 'slv_invalid_records' AS target_table,
        (SELECT count(*) FROM quarantine WHERE quarantine.batch_id = batches.batch_id) AS failed_records
    FROM batches
    UNION ALL
    SELECT batch_id, 'fact_uniqueness_check', 'fact_weather_observations',
        (SELECT count(*) FROM (SELECT 1 FROM facts GROUP BY location_key, observation_epoch HAVING count(*) > 1))
    FROM batches
)
