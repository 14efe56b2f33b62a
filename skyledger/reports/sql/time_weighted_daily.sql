WITH spans AS (
    SELECT *, least(next_epoch, last_updated_epoch + 21600) AS ends,
        (floor(last_updated_epoch / 86400) + unnest([0, 1]))::BIGINT AS day_no
    FROM (${reading_series})
),
held AS (
    SELECT *, least(ends, (day_no + 1) * 86400) - greatest(last_updated_epoch, day_no * 86400) AS duration FROM spans
)
SELECT location_key, DATE '1970-01-01' + day_no::INT AS utc_date, sum(duration)::BIGINT AS covered_seconds,
    sum(temp_celsius * duration) / sum(duration) AS mean_temp_celsius,
    sum(solar_shortwave_radiation * duration) / 3600 AS solar_wh_m2
FROM held
WHERE duration > 0
GROUP BY ALL
