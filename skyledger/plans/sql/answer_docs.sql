-- The answered requests with their answers.
SELECT *, request_id AS id, try_cast(body AS JSON) AS doc FROM (${request_outcomes}) WHERE succeeded
