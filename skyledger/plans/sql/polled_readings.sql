-- What polling lands in bronze, apart from the time of the run.
WITH docs AS (FROM (${answer_docs}) WHERE endpoint = 'current.json'), nodes AS (${json_nodes})
SELECT request_id,
    any_value(text) FILTER (path = 'location.name') AS name,
    any_value(whole) FILTER (path = 'current.last_updated_epoch') AS last_updated_epoch,
    any_value(number) FILTER (path = 'current.temp_c') AS temp_c,
    batch_id,
    'weather_api' AS source_system
FROM docs LEFT JOIN nodes USING (id)
GROUP BY ALL
