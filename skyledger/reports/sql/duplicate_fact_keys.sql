SELECT location_key, observation_epoch, count(*) AS row_count, count(DISTINCT fact) AS versions,
    min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM stored_facts fact
GROUP BY ALL
HAVING row_count > 1
