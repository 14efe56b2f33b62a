SELECT request_id, endpoint,
    min(received_at) FILTER (status = 200
        AND received_at BETWEEN requested_at AND requested_at + INTERVAL 60 SECONDS) AS answered_at,
    answered_at IS NULL AS overdue
FROM api_requests LEFT JOIN api_replies USING (request_id)
GROUP BY request_id, endpoint
