-- Adjoining product versions in different categories.
-- uses: snap_products
SELECT
    later.product_id,
    later.valid_from AS moved_at,
    later.product_name,
    earlier.product_category_id AS old_category_id,
    later.product_category_id AS new_category_id
FROM snap_products AS earlier
JOIN snap_products AS later ON later.product_id = earlier.product_id AND later.valid_from = earlier.valid_to
WHERE old_category_id IS DISTINCT FROM new_category_id
