-- The department versions, the first of each backdated, under their surrogate keys.
-- uses: snap_departments
WITH backdated AS (
    SELECT
        *,
        if(valid_from = min(valid_from) OVER (PARTITION BY department_id), TIMESTAMP '1900-01-01', valid_from) AS starts
    FROM snap_departments
)
SELECT
    md5(department_id || '-' || strftime(starts, '%Y-%m-%d %H:%M:%S.%g')) AS department_key,
    department_id,
    department_name,
    starts AS valid_from,
    valid_to,
    scd_id,
    scd_updated_at
FROM backdated
