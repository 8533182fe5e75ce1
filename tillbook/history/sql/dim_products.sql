-- The product versions, the first of each backdated, under their surrogate keys.
-- uses: snap_products
WITH backdated AS (
    SELECT
        *,
        if(valid_from = min(valid_from) OVER (PARTITION BY product_id), TIMESTAMP '1900-01-01', valid_from) AS starts
    FROM snap_products
)
SELECT
    md5(product_id || '-' || strftime(starts, '%Y-%m-%d %H:%M:%S.%g')) AS product_key,
    product_id,
    product_category_id AS category_id,
    product_name,
    product_description,
    product_price,
    product_image,
    starts AS valid_from,
    valid_to,
    scd_id,
    scd_updated_at
FROM backdated
