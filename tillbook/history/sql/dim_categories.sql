-- The category versions, the first of each backdated, under their surrogate keys.
-- uses: snap_categories
WITH backdated AS (
    SELECT
        *,
        if(valid_from = min(valid_from) OVER (PARTITION BY category_id), TIMESTAMP '1900-01-01', valid_from) AS starts
    FROM snap_categories
)
SELECT
    md5(category_id || '-' || strftime(starts, '%Y-%m-%d %H:%M:%S.%g')) AS category_key,
    category_id,
    category_department_id AS department_id,
    category_name,
    starts AS valid_from,
    valid_to,
    scd_id,
    scd_updated_at
FROM backdated
