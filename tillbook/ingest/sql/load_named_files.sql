-- Two loads of order files: the first landing's, then those of every landing but the last.
-- uses: csv_accepted_lines
WITH files AS (
    SELECT file_name, min(landed_at) AS landed_at FROM csv_lines WHERE table_name = 'orders' GROUP BY ALL
),
named AS (
    SELECT 1 AS load_no, file_name FROM files WHERE landed_at = (SELECT min(landed_at) FROM files)
    UNION ALL
    SELECT 2, file_name FROM files WHERE landed_at < (SELECT max(landed_at) FROM files)
),
attempts AS (
    SELECT *, load_no = min(load_no) OVER (PARTITION BY file_name) AS is_new FROM named
),
outcomes AS (
    SELECT file_name, true AS accepted FROM csv_accepted_lines WHERE table_name = 'orders'
    UNION ALL
    SELECT file_name, false FROM csv_rejected_lines WHERE table_name = 'orders'
)
SELECT
    load_no,
    file_name,
    if(is_new, 'LOADED', 'SKIPPED') AS load_status,
    count(*) FILTER (is_new AND accepted) AS rows_loaded,
    count(*) FILTER (is_new AND NOT accepted) AS rows_rejected,
    (sum(rows_loaded) OVER (ORDER BY load_no))::BIGINT AS table_rows
FROM attempts
LEFT JOIN outcomes USING (file_name)
GROUP BY load_no, file_name, is_new
