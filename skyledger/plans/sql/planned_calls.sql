-- The calls of the next batch, without their ids.
WITH places AS (SELECT lower(trim(q, ' ')) AS q, min(location_id) AS location_id FROM watched_locations GROUP BY ALL)
SELECT location_id, 'next' AS batch_id, unnest(['current.json', 'forecast.json']) AS endpoint, q,
    NULL::DATE AS dt, unnest([NULL, 3])::BIGINT AS days
FROM places
WHERE q <> ''
