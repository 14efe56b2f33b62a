WITH RECURSIVE spelt AS (SELECT *, lower(trim(city, ' ')) AS spelling FROM (${dim_location})),
links AS (
    FROM (
        SELECT here, there FROM (${location_distances}) WHERE km <= 1
        UNION
        SELECT a.location_key, b.location_key FROM spelt a JOIN spelt b USING (country, spelling)
    )
),
reach AS (
    SELECT here, there FROM links
    UNION
    SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there
)
SELECT location_key, city, min(there) AS group_key, count(*) AS group_size
FROM spelt JOIN reach ON here = location_key
GROUP BY ALL
