SELECT endpoint, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS tries,
    count(*) FILTER (status = 200) AS ok,
    count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status IN (500, 502, 503, 504)) AS server_errors,
    count(*) FILTER (status IS NULL) AS network_errors,
    tries - ok - throttled - server_errors - network_errors AS other_errors,
    list(elapsed_ms ORDER BY elapsed_ms)[ceil(tries * 0.50)::BIGINT] AS p50_ms,
    list(elapsed_ms ORDER BY elapsed_ms)[ceil(tries * 0.95)::BIGINT] AS p95_ms
FROM (SELECT DISTINCT * FROM api_replies) JOIN api_requests USING (request_id)
GROUP BY endpoint, hour_start
