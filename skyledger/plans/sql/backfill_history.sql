WITH docs AS (FROM (${answer_docs}) WHERE endpoint = 'history.json'), entries AS (${answered_days})
SELECT r.request_id, r.q, r.dt, docs.id IS NOT NULL AS landed, avgtemp_c, totalprecip_mm, hour_count
FROM api_requests r
LEFT JOIN docs ON docs.id = r.request_id
LEFT JOIN entries ON entries.id = r.request_id AND written_date = r.dt::VARCHAR
WHERE r.endpoint = 'history.json'
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY day_number) = 1
