WITH docs AS (
    SELECT *, dense_rank() OVER (ORDER BY first_landed, batch_id) AS part
    FROM (SELECT *, min(landed_at) OVER (PARTITION BY batch_id) AS first_landed
          FROM (${payload_docs}) WHERE doc IS NOT NULL)
),
described AS (${schema_by_part})
SELECT batch_id, path,
    CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change_type,
    old_type, new_type
FROM (SELECT part + 1 AS part, path, data_type AS old_type FROM described)
FULL JOIN (SELECT part, path, data_type AS new_type FROM described) USING (part, path)
JOIN (SELECT DISTINCT part, batch_id FROM docs) USING (part)
WHERE part > 1 AND old_type IS DISTINCT FROM new_type
