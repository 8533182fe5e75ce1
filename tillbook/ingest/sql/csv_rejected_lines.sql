-- The data lines with a field that cannot be typed, and the leftmost such field.
-- uses: csv_layouts
WITH fields AS (
    SELECT *, string_split(line_text, ',')[field_no] AS written, trim(written, ' ') AS bare
    FROM csv_lines
    JOIN csv_layouts USING (table_name)
    WHERE line_no != 1
)
SELECT file_name, line_no, table_name, column_name, written AS bad_value, line_text
FROM fields
WHERE written != '' AND NOT CASE kind
    WHEN 'integer' THEN regexp_full_match(bare, '[+-]?\d+') AND try_cast(bare AS BIGINT) IS NOT NULL
    WHEN 'decimal' THEN regexp_full_match(bare, '[+-]?\d+(\.\d+)?')
        AND coalesce(abs(try_cast(bare AS DECIMAL(38, 2))) < 100000000, false)
    WHEN 'time' THEN regexp_full_match(bare, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
        AND coalesce(year(try_cast(bare AS TIMESTAMP)) > 0, false)
    ELSE true
END
QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY field_no) = 1
