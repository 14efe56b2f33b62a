-- Landed payloads. doc is null unless the text is a JSON object.
SELECT *, payload_id AS id,
    if(json_type(try_cast(json_str AS JSON)) = 'OBJECT', try_cast(json_str AS JSON), NULL) AS doc
FROM raw_payloads
