-- The paths of docs and their types, for each part.
WITH paths AS (
    SELECT part, regexp_replace(path, '\[\d+\]', '[]', 'g') AS path,
        CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
             WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
             ELSE 'string' END AS data_type,
        count(DISTINCT id) FILTER (kind IS NOT NULL) AS payloads
    FROM (${json_nodes}) JOIN docs USING (id)
    GROUP BY 1, 2
)
FROM paths
WHERE NOT EXISTS (
    FROM paths above
    WHERE above.part = paths.part AND above.data_type = 'string'
        AND (starts_with(paths.path, above.path || '.') OR starts_with(paths.path, above.path || '[]'))
)
