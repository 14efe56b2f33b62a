SELECT batch_id,
    count(*) FILTER (warm AND moist) AS accepted_rows,
    count(*) FILTER (NOT (warm AND moist)) AS rejected_rows,
    count(*) FILTER (NOT warm) AS temperature_failures,
    count(*) FILTER (NOT moist) AS humidity_failures
FROM (
    SELECT batch_id, coalesce(b.current.temp_c > -80, false) AS warm, coalesce(b.current.humidity >= 0, false) AS moist
    FROM bronze_observations b
)
GROUP BY batch_id
