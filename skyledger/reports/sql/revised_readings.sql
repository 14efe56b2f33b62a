SELECT location_key, last_updated_epoch, len(history) AS deliveries, versions,
    history[1].temp_celsius AS first_temp_celsius, history[-1].temp_celsius AS final_temp_celsius,
    history[1].precipitation_mm AS first_precipitation_mm, history[-1].precipitation_mm AS final_precipitation_mm,
    history[1].ingestion_timestamp AS first_ingested, history[-1].ingestion_timestamp AS final_ingested
FROM (
    SELECT md5(name || '||' || region || '||' || country) AS location_key, last_updated_epoch,
        count(DISTINCT (temp_celsius, precipitation_mm)) AS versions,
        list_sort(list(struct_pack(ingestion_timestamp, batch_id, temp_celsius, precipitation_mm))) AS history
    FROM (${valid_bronze})
    GROUP BY ALL
)
WHERE versions > 1
