SELECT country, make_timestamp(last_updated_epoch * 1000000)::DATE AS reading_date, count(*) AS readings,
    count(*) FILTER (delay > 86400) AS late_readings, count(*) FILTER (batches > 1) AS redelivered_readings,
    median(delay)::DOUBLE AS median_lag_seconds, max(delay) AS max_lag_seconds
FROM (
    SELECT name, country, last_updated_epoch, count(DISTINCT batch_id) AS batches,
        floor(epoch(min(ingestion_timestamp)))::BIGINT - last_updated_epoch AS delay
    FROM (${flat_bronze})
    WHERE name IS NOT NULL AND country IS NOT NULL AND last_updated_epoch IS NOT NULL
    GROUP BY name, country, last_updated_epoch
)
GROUP BY ALL
