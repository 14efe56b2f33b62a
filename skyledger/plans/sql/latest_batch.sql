SELECT max(batch_id) AS batch_id, ingestion_timestamp
FROM bronze_observations
WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM bronze_observations)
GROUP BY ALL
