-- One version for each extract in which a category first appears or differs from the extract before.
WITH agreed AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM raw_categories WHERE category_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY category_id, run_ts) = 1
),
changed AS (
    SELECT *
    FROM agreed
    WINDOW extracts AS (PARTITION BY category_id ORDER BY run_ts)
    QUALIFY row_number() OVER extracts = 1
        OR category_department_id IS DISTINCT FROM lag(category_department_id) OVER extracts
        OR category_name IS DISTINCT FROM lag(category_name) OVER extracts
)
SELECT
    category_id,
    category_department_id,
    category_name,
    md5(category_id || '-' || strftime(run_ts, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
    run_ts AS scd_updated_at,
    run_ts AS valid_from,
    lead(run_ts) OVER (PARTITION BY category_id ORDER BY run_ts) AS valid_to
FROM changed
