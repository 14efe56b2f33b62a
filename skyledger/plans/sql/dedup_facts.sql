SELECT DISTINCT ON (location_key, observation_epoch) *
FROM stored_facts
ORDER BY ingestion_timestamp DESC, batch_id DESC, COLUMNS(*) DESC NULLS LAST
