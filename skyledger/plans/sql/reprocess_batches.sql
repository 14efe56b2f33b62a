SELECT name, last_updated_epoch, region, country, temp_celsius, precipitation_mm, localtime_epoch,
    ingestion_timestamp, batch_id
FROM (${newest_of_silver_and_bronze})
