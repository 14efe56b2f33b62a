-- Every value in docs, by its path.
SELECT
    docs.id,
    substr(node.fullkey, 3).replace('"', '') AS path,
    CASE node.type
        WHEN 'OBJECT' THEN 'struct' WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'UBIGINT' THEN 'bigint' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
        WHEN 'VARCHAR' THEN 'string' END AS kind,
    if(kind = 'string', node.value ->> '$', NULL) AS text,
    if(kind = 'bigint', try_cast(node.value AS BIGINT), NULL) AS whole,
    if(kind IN ('bigint', 'double'), try_cast(node.value AS DOUBLE), NULL) AS number,
    if(kind = 'array', json_array_length(node.value)::BIGINT, NULL) AS items
FROM docs, json_tree(docs.doc) node
WHERE node.fullkey <> '$'
