WITH watched AS (
    SELECT lower(trim(q, ' ')) AS place,
        min(location_id) OVER (PARTITION BY lower(trim(q, ' '))) AS location_id, added_on,
        DATE '2024-03-09' + unnest(range(30))::INT AS dt
    FROM watched_locations
),
covered AS (
    SELECT lower(trim(name, ' ')) AS place, observation_date AS dt FROM (${readings})
    UNION ALL
    SELECT lower(trim(name, ' ')), observation_date FROM (${reported_days}) WHERE endpoint = 'history.json'
)
SELECT DISTINCT location_id, place AS q, dt
FROM watched ANTI JOIN covered USING (place, dt)
WHERE place <> '' AND (added_on IS NULL OR dt >= added_on)
