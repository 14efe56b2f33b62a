WITH observations AS (
    FROM (${flat_bronze})
    UNION ALL BY NAME
    SELECT flat.* EXCLUDE (payload_id), landed_at AS ingestion_timestamp, 'weather_api' AS source_system
    FROM (${flatten_payloads}) flat JOIN raw_payloads USING (payload_id)
),
candidates AS (SELECT * EXCLUDE (broken) FROM (${rule_checks}) WHERE len(broken) = 0),
silver AS (${merged_silver})
FROM (${daily_by_city})
