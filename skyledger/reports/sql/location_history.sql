WITH marked AS (
    SELECT *, (region, latitude, longitude, timezone_id) IS DISTINCT FROM
        lag((region, latitude, longitude, timezone_id))
            OVER (PARTITION BY name, country ORDER BY last_updated_epoch) AS opens
    FROM silver_observations
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY name, country ORDER BY last_updated_epoch) AS version
    FROM marked
)
SELECT name, country, version, region, latitude, longitude, timezone_id, min(last_updated_epoch) AS valid_from_epoch,
    lead(min(last_updated_epoch)) OVER (PARTITION BY name, country ORDER BY version) AS valid_to_epoch,
    valid_to_epoch IS NULL AS is_current, count(*) AS readings
FROM numbered
GROUP BY name, country, version, region, latitude, longitude, timezone_id
