SELECT DISTINCT location_key, observation_date,
    count(DISTINCT observation_date) OVER week AS days_in_week,
    round((avg(temp_celsius) OVER week)::DECIMAL(28, 9), 2)::DOUBLE AS week_avg_temp_celsius,
    round(sum(precipitation_mm::DECIMAL(28, 9)) OVER week, 2)::DOUBLE AS week_rain_mm,
    round((max(wind_speed) OVER week)::DECIMAL(28, 9), 2)::DOUBLE AS week_peak_wind_kph,
    round(sum(precipitation_mm::DECIMAL(28, 9)) OVER so_far, 2)::DOUBLE AS cumulative_rain_mm
FROM (${readings})
WHERE observation_date IS NOT NULL
WINDOW so_far AS (PARTITION BY location_key ORDER BY observation_date),
    week AS (PARTITION BY location_key ORDER BY observation_date RANGE INTERVAL 6 DAYS PRECEDING)
