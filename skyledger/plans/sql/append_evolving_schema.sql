SELECT batch_id, count(*) AS row_count, count(dni) AS dni_rows, count(pm2_5) AS pm2_5_rows,
    count(o3) AS o3_rows, count(alert_count) AS alert_rows,
    sum(uv::DECIMAL(28, 9))::DOUBLE AS uv_total, sum(cloud::DECIMAL(28, 9))::DOUBLE AS cloud_total
FROM (
    FROM (${parsed_payloads})
    UNION ALL BY NAME
    SELECT batch_id, b.current.dni, b.current.air_quality.pm2_5, b.current.uv, b.current.cloud
    FROM bronze_observations b
)
GROUP BY batch_id
