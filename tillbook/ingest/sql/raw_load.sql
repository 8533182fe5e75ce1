-- Stored rows, rejected lines and null fields for each raw table.
-- uses: csv_accepted_lines
SELECT
    upper(target) AS table_name,
    (SELECT count(*) FROM csv_accepted_lines AS line WHERE line.table_name = target) AS record_count,
    (SELECT count(*) FROM csv_rejected_lines AS line WHERE line.table_name = target) AS rejected_count,
    (
        SELECT count(*)
        FROM csv_accepted_lines AS line
        JOIN csv_layouts USING (table_name)
        WHERE line.table_name = target AND f[field_no] IS NULL
    ) AS null_count
FROM (SELECT DISTINCT table_name AS target FROM csv_layouts)
