SELECT endpoint, lower(trim(q, ' ')) AS q, count(*) AS calls,
    count(*) - count(DISTINCT (batch_id, dt, days)) AS wasted_calls
FROM api_requests
GROUP BY ALL
HAVING wasted_calls > 0
