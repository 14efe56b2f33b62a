-- The rows of silver with their location key and, where readable, their local time and day.
SELECT *,
    md5(name || '||' || region || '||' || country) AS location_key,
    if(regexp_full_match(last_updated, '\d{4}-\d\d-\d\d \d\d?:\d\d'),
       try_strptime(last_updated, '%Y-%m-%d %H:%M'), NULL) AS observation_timestamp,
    observation_timestamp::DATE AS observation_date
FROM silver
