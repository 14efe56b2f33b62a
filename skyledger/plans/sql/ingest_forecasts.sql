WITH docs AS (FROM (${answer_docs}) WHERE endpoint = 'forecast.json'), entries AS (${answered_days})
SELECT request_id, day_number, batch_id,
    if(json_type(doc, '$.location.name') = 'VARCHAR', doc ->> '$.location.name', NULL) AS name,
    if(regexp_full_match(written_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(written_date AS DATE), NULL)
        AS forecast_date,
    mintemp_c, maxtemp_c, totalprecip_mm, daily_chance_of_rain
FROM docs JOIN entries USING (id)
