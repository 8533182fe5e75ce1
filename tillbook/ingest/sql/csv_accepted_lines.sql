-- The data lines that load, split into the list f, in which empty fields are null.
-- uses: csv_rejected_lines
SELECT file_name, table_name, [nullif(field, '') FOR field IN string_split(line_text, ',')] AS f
FROM csv_lines
ANTI JOIN csv_rejected_lines USING (file_name, line_no)
WHERE line_no != 1 AND line_text != ''
