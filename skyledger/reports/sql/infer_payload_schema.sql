WITH docs AS (SELECT *, 0 AS part FROM (${payload_docs})) SELECT * EXCLUDE (part) FROM (${schema_by_part})
