SELECT table_name, path, max(removed_at) AS retired_at, max(size_bytes) AS size_bytes
FROM (${maintained_files})
WHERE path NOT IN (SELECT path FROM table_files WHERE removed_at IS NULL)
GROUP BY table_name, path
HAVING retired_at < TIMESTAMPTZ '2024-05-12 00:00:00+00' - INTERVAL 168 HOURS
