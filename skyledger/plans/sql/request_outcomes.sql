-- Each request with the first of its three tries that succeeds, or else the third.
SELECT requests.*, tries.attempt, replies.status, replies.body,
    coalesce(replies.status = 200 AND json_type(try_cast(replies.body AS JSON)) = 'OBJECT', false) AS succeeded
FROM api_requests requests
JOIN (SELECT request_id, unnest([1, 2, 3])::BIGINT AS attempt FROM api_requests) tries USING (request_id)
LEFT JOIN (SELECT DISTINCT * FROM api_replies) replies USING (request_id, attempt)
QUALIFY tries.attempt = coalesce(min(tries.attempt) FILTER (succeeded) OVER (PARTITION BY request_id), 3)
