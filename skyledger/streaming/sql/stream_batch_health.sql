SELECT batch_id, count(*) AS bronze_count, count(*) FILTER (len(broken) > 0) AS quarantine_count,
    if(quarantine_count = 0, 'PASSED', 'FAILED') AS status, max(ingestion_timestamp) AS last_ingested,
    max(floor(epoch(ingestion_timestamp))::BIGINT - last_updated_epoch) AS max_lag_seconds
FROM (${checked_bronze})
GROUP BY batch_id
