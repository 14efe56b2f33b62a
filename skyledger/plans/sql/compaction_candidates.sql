SELECT table_name, folder_day, count(*) AS live_files,
    count(*) FILTER (size < 134217728) AS small_files,
    coalesce(sum(size) FILTER (size < 134217728), 0)::BIGINT AS small_bytes,
    greatest(1, ceil(small_bytes / 134217728))::BIGINT AS target_files
FROM (SELECT table_name, folder_day, path, max(size_bytes) AS size
      FROM (${maintained_files}) WHERE removed_at IS NULL GROUP BY ALL)
GROUP BY table_name, folder_day
HAVING target_files < small_files
