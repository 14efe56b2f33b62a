WITH times AS (
    SELECT r.name, last_updated_epoch, observation_timestamp AS stated_time,
        date_trunc('minute', timezone(zones.name, to_timestamp(last_updated_epoch))) AS expected_time
    FROM (${readings}) r LEFT JOIN pg_timezone_names() zones ON zones.name = timezone_id
)
SELECT name, last_updated_epoch,
    CASE WHEN stated_time IS NULL THEN 'unreadable_time'
         WHEN expected_time IS NULL THEN 'unknown_zone'
         WHEN stated_time <> expected_time THEN 'mismatch' END AS problem,
    stated_time, expected_time, date_diff('minute', expected_time, stated_time) AS difference_minutes,
    stated_time::DATE <> expected_time::DATE AS wrong_day
FROM times
WHERE problem IS NOT NULL
