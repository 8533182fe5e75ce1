-- One version for each extract in which a department first appears or differs from the extract before.
WITH agreed AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM raw_departments WHERE department_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY department_id, run_ts) = 1
),
changed AS (
    SELECT *
    FROM agreed
    WINDOW extracts AS (PARTITION BY department_id ORDER BY run_ts)
    QUALIFY row_number() OVER extracts = 1
        OR department_name IS DISTINCT FROM lag(department_name) OVER extracts
)
SELECT
    department_id,
    department_name,
    md5(department_id || '-' || strftime(run_ts, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
    run_ts AS scd_updated_at,
    run_ts AS valid_from,
    lead(run_ts) OVER (PARTITION BY department_id ORDER BY run_ts) AS valid_to
FROM changed
