SELECT month_start, ['region', 'country', 'all'][1 + grouping(country) + grouping(region)] AS level, country, region,
    count(*) AS readings,
    count(DISTINCT location_key) AS locations,
    count(DISTINCT (location_key, observation_date)) FILTER (precipitation_mm > 0) AS wet_days,
    round(favg(temp_celsius)::DECIMAL(28, 9), 2)::DOUBLE AS avg_temp_celsius,
    min(temp_celsius) AS min_temp_celsius,
    max(temp_celsius) AS max_temp_celsius,
    max(wind_speed) AS peak_wind_kph
FROM (SELECT *, date_trunc('month', observation_date)::DATE AS month_start
      FROM (${readings}) WHERE observation_date IS NOT NULL)
GROUP BY month_start, ROLLUP (country, region)
