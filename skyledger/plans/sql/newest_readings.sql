-- The newest of the candidates for each name and epoch; the other columns break ties.
SELECT DISTINCT ON (name, last_updated_epoch) *
FROM candidates
ORDER BY ingestion_timestamp DESC, batch_id DESC, localtime_epoch DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
