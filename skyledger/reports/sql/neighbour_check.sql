WITH daily AS (${location_days})
SELECT own.location_key, own.observation_date, own.rounded_temp::DOUBLE AS avg_temp_celsius, count(*) AS neighbours,
    median(other.rounded_temp::DECIMAL(28, 3))::DOUBLE AS neighbour_median,
    abs(own.rounded_temp - median(other.rounded_temp::DECIMAL(28, 3))) > 5 AS suspect
FROM (${location_distances})
JOIN daily own ON own.location_key = here
JOIN daily other ON other.location_key = there AND other.observation_date = own.observation_date
WHERE km <= 30 AND here <> there
GROUP BY own.location_key, own.observation_date, own.rounded_temp
HAVING count(*) >= 2
