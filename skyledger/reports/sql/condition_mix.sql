SELECT *, readings / sum(readings) OVER (PARTITION BY country, month_start) AS share
FROM (
    SELECT country, date_trunc('month', observation_date)::DATE AS month_start, condition_code, condition_text,
        count(*) AS readings, count(DISTINCT location_key) AS locations
    FROM (${readings}) JOIN (${dim_weather_condition}) USING (condition_code)
    WHERE observation_date IS NOT NULL
    GROUP BY ALL
)
