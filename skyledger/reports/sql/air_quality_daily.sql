WITH observations AS (
    FROM (${flat_bronze}) POSITIONAL JOIN (SELECT b.current.air_quality.pm2_5 FROM bronze_observations b)
),
silver AS (
    SELECT DISTINCT ON (name, region, country, last_updated_epoch) *
    FROM (${rule_checks})
    WHERE len(broken) = 0 AND pm2_5 >= 0
    ORDER BY ingestion_timestamp DESC, batch_id DESC, localtime_epoch DESC NULLS LAST, pm2_5 DESC, last_updated DESC
)
SELECT location_key, observation_date, name AS city, count(*) AS readings,
    round(avg(pm2_5)::DECIMAL(28, 9), 2)::DOUBLE AS avg_pm2_5, max(pm2_5) AS max_pm2_5
FROM (${keyed_silver})
WHERE observation_date IS NOT NULL
GROUP BY ALL
