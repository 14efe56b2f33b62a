-- The payload fields that the bronze queries report.
WITH docs AS (${payload_docs}), nodes AS (${json_nodes})
SELECT payload_id, doc IS NOT NULL AS parsed,
    any_value(text) FILTER (path = 'location.name') AS name,
    any_value(whole) FILTER (path = 'current.last_updated_epoch') AS last_updated_epoch,
    any_value(number) FILTER (path = 'current.temp_c') AS temp_c,
    any_value(number) FILTER (path = 'current.uv') AS uv,
    any_value(number) FILTER (path = 'current.cloud') AS cloud,
    any_value(number) FILTER (path = 'current.dni') AS dni,
    any_value(text) FILTER (path = 'current.condition.text') AS condition_text,
    any_value(number) FILTER (path = 'current.air_quality.pm2_5') AS pm2_5,
    any_value(number) FILTER (path = 'current.air_quality.o3') AS o3,
    any_value(items) FILTER (path = 'alerts') AS alert_count,
    landed_at AS ingestion_timestamp, batch_id, 'weather_api' AS source_system
FROM docs LEFT JOIN nodes USING (id)
GROUP BY ALL
