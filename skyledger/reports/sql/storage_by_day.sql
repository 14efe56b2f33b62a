WITH entries AS (
    SELECT DISTINCT table_name, path, size_bytes, added_at, coalesce(removed_at, 'infinity') AS until FROM table_files
),
-- The entries that no earlier one of the same file reaches.
openings AS (
    SELECT DISTINCT table_name, path, added_at FROM entries e
    WHERE NOT EXISTS (
        FROM entries o
        WHERE (o.table_name, o.path) = (e.table_name, e.path) AND o.added_at < e.added_at AND e.added_at <= o.until)
),
files AS (
    SELECT e.table_name, max(size_bytes) AS size_bytes, make_timestamp(epoch_us(o.added_at))::DATE AS added,
        make_timestamp(epoch_us(nullif(max(until), 'infinity')))::DATE AS retired
    FROM entries e ASOF JOIN openings o ON e.table_name = o.table_name AND e.path = o.path AND e.added_at >= o.added_at
    GROUP BY e.table_name, e.path, o.added_at
),
days AS (SELECT DISTINCT table_name, unnest([added, retired]) AS day FROM files)
SELECT table_name, day,
    count(*) FILTER (added = day) AS files_added,
    count(*) FILTER (retired = day) AS files_retired,
    count(*) FILTER (added <= day) - count(*) FILTER (retired <= day) AS live_files,
    sum(if(added <= day, size_bytes, 0) - if(retired <= day, size_bytes, 0))::BIGINT AS live_bytes
FROM days JOIN files USING (table_name)
WHERE day IS NOT NULL
GROUP BY ALL
