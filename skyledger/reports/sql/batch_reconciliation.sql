WITH ranked AS (
    SELECT batch_id, name, last_updated_epoch, len(broken) = 0 AS valid,
        row_number() OVER (PARTITION BY name, last_updated_epoch, valid
                           ORDER BY ingestion_timestamp DESC, batch_id DESC) AS place
    FROM (${checked_bronze})
)
SELECT ranked.batch_id, count(*) AS bronze_rows,
    count(*) FILTER (NOT valid) AS quarantined,
    count(*) FILTER (valid AND place > 1) AS superseded,
    count(*) FILTER (valid AND place = 1 AND stored.batch_id IS NOT NULL) AS updated,
    count(*) FILTER (valid AND place = 1 AND stored.batch_id IS NULL) AS inserted
FROM ranked LEFT JOIN silver_observations stored USING (name, last_updated_epoch)
GROUP BY ranked.batch_id
