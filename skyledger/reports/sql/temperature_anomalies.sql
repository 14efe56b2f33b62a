WITH daily AS (SELECT location_key, observation_date, rounded_temp::DOUBLE AS temp FROM (${location_days}))
SELECT today.location_key, today.observation_date, today.temp AS avg_temp_celsius, count(*) AS baseline_days,
    avg(past.temp) AS baseline_mean, stddev_samp(past.temp) AS baseline_stddev,
    if(min(past.temp) < max(past.temp), (today.temp - baseline_mean) / baseline_stddev, NULL) AS z_score
FROM daily today
JOIN daily past ON past.location_key = today.location_key
    AND today.observation_date - past.observation_date BETWEEN 1 AND 14
GROUP BY today.location_key, today.observation_date, today.temp
HAVING count(*) >= 7
