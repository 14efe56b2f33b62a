WITH compared AS (
    SELECT batch_id, ingestion_timestamp, (
        SELECT max(f.ingestion_timestamp) FROM stored_facts f
        WHERE f.location_key = r.location_key AND f.observation_epoch = r.last_updated_epoch
    ) AS stored_version
    FROM (${readings}) r
)
SELECT batch_id, count(*) AS readings,
    count(*) FILTER (stored_version IS NULL) AS missing_facts,
    count(*) FILTER (stored_version < ingestion_timestamp) AS outdated_facts
FROM compared
GROUP BY ALL
HAVING missing_facts + outdated_facts > 0
