WITH points AS (SELECT location_key, last_updated_epoch AS moment, temp_celsius, pressure FROM (${readings})),
grid AS (
    SELECT location_key,
        unnest(generate_series(ceil(min(moment) / 3600)::BIGINT * 3600, max(moment), 3600)) AS hour_epoch
    FROM points
    GROUP BY location_key
),
spans AS (
    SELECT grid.*, a, b,
        CASE WHEN a.moment = b.moment THEN 'observed'
             WHEN b.moment - a.moment <= 46800 THEN 'interpolated' ELSE 'gap' END AS method,
        CASE method WHEN 'observed' THEN 0
                    WHEN 'interpolated' THEN (hour_epoch - a.moment) / (b.moment - a.moment) END AS progress
    FROM grid
    ASOF JOIN points a ON a.location_key = grid.location_key AND a.moment <= hour_epoch
    ASOF JOIN points b ON b.location_key = grid.location_key AND b.moment >= hour_epoch
)
SELECT location_key, hour_epoch, method,
    a.temp_celsius + (b.temp_celsius - a.temp_celsius) * progress AS temp_celsius,
    a.pressure + (b.pressure - a.pressure) * progress AS pressure
FROM spans
