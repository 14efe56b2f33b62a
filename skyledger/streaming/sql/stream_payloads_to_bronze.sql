SELECT payload_id, parsed, name, last_updated_epoch, temp_c, o3, ingestion_timestamp, batch_id, source_system
FROM (${parsed_payloads})
