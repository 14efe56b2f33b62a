WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (
        condition, wind_direction, last_updated, country, "localtime", name, region, timezone_id, ingestion_timestamp,
        batch_id, source_system))::DOUBLE
    FROM (${flat_bronze})
)
SELECT column_name, count(*) AS row_count, count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
    min(cell) AS min_value, max(cell) AS max_value, favg(cell) AS mean_value, stddev_samp(cell) AS stddev_value
FROM numbers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
