WITH places AS (
    SELECT lower(trim(q, ' ')) AS q, min(location_id) AS location_id FROM watched_locations GROUP BY ALL
), asked AS (
    SELECT *, if(regexp_full_match(q, '[-+]?\d+(\.\d+)? *, *[-+]?\d+(\.\d+)?'), try_cast(string_split(q, ',') AS DOUBLE[]), NULL) AS point
    FROM places
)
SELECT location_id, q, count(name) AS readings, max(last_updated_epoch) AS last_epoch,
    CASE WHEN count(name) = 0 THEN 'never_seen'
         WHEN max(last_updated_epoch) + 86400 < (SELECT max(last_updated_epoch) FROM silver_observations) THEN 'silent'
         ELSE 'reporting' END AS status
FROM asked LEFT JOIN silver_observations ON if(point IS NULL, q = lower(trim(name, ' ')), point = [latitude, longitude])
WHERE q <> ''
GROUP BY location_id, q
