SELECT location_key, from_epoch, to_epoch, city, to_epoch - from_epoch AS gap_seconds, ongoing
FROM (
    SELECT location_key, last_updated_epoch AS from_epoch,
        coalesce(next_epoch, max(last_updated_epoch) OVER ()) AS to_epoch,
        name AS city, next_epoch IS NULL AS ongoing
    FROM (${reading_series})
)
WHERE gap_seconds > 86400
