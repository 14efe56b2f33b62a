SELECT request_id, endpoint, succeeded, attempt AS attempts, status AS last_status,
    [0, 1, 2.5][attempt]::DOUBLE AS backoff_seconds,
    if(succeeded, body, NULL) AS payload
FROM (${request_outcomes})
