-- The counts that the daily sketches estimate.
WITH seen AS (
    SELECT ingestion_timestamp::DATE AS day, name, last_updated_epoch AS epoch
    FROM (${flat_bronze})
    WHERE name IS NOT NULL AND last_updated_epoch IS NOT NULL
)
SELECT ingestion_date,
    count(*) FILTER (day = ingestion_date) AS row_count,
    count(DISTINCT name) FILTER (day = ingestion_date) AS cities,
    count(DISTINCT (name, epoch)) FILTER (day = ingestion_date) AS readings,
    count(DISTINCT name) AS week_cities,
    count(DISTINCT (name, epoch)) AS week_readings
FROM (SELECT DISTINCT day AS ingestion_date FROM seen)
JOIN seen ON day BETWEEN ingestion_date - 6 AND ingestion_date
GROUP BY ingestion_date
ORDER BY ingestion_date
