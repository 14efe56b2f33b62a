-- One row per entry in the list of days of each answer in docs.
SELECT id, regexp_extract(path, '\[(\d+)\]', 1)::BIGINT + 1 AS day_number,
    any_value(text) FILTER (member = '.date') AS written_date,
    any_value(number) FILTER (member = '.day.mintemp_c') AS mintemp_c,
    any_value(number) FILTER (member = '.day.maxtemp_c') AS maxtemp_c,
    any_value(number) FILTER (member = '.day.avgtemp_c') AS avgtemp_c,
    any_value(number) FILTER (member = '.day.totalprecip_mm') AS totalprecip_mm,
    any_value(whole) FILTER (member = '.day.daily_chance_of_rain') AS daily_chance_of_rain,
    any_value(items) FILTER (member = '.hour') AS hour_count
FROM (SELECT *, substr(path, strpos(path, ']') + 1) AS member FROM (${json_nodes}))
WHERE starts_with(path, 'forecast.forecastday[')
GROUP BY ALL
