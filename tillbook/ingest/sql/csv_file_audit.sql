-- Header, empty, ragged and repeated lines of each landed file.
-- uses: csv_layouts
WITH expected AS (
    SELECT table_name, count(*) AS field_count, arg_min(column_name, field_no) AS first_column
    FROM csv_layouts
    GROUP BY ALL
),
lines AS (
    SELECT *, string_split(line_text, ',') AS f, line_no != 1 AND line_text != '' AS is_data
    FROM csv_lines
    JOIN expected USING (table_name)
)
SELECT
    file_name,
    table_name,
    count(*) AS line_count,
    bool_or(line_no = 1 AND f[1] = first_column) AS has_header,
    count(*) FILTER (line_no != 1 AND line_text = '') AS empty_lines,
    count(*) FILTER (is_data AND len(f) < field_count) AS short_lines,
    count(*) FILTER (is_data AND len(f) > field_count) AS long_lines,
    count(*) FILTER (is_data) - count(DISTINCT line_text) FILTER (is_data) AS repeated_lines
FROM lines
GROUP BY ALL
