-- The catalogue as recorded at the start of 2023-09-01.
-- uses: snap_products, snap_categories, snap_departments
SELECT
    product_id,
    product_name,
    product_price,
    product_category_id AS category_id,
    category_name,
    category_department_id AS department_id,
    department_name,
    p.valid_from,
    p.valid_to
FROM (FROM snap_products WHERE valid_from <= '2023-09-01' AND coalesce(valid_to > '2023-09-01', true)) AS p
LEFT JOIN (FROM snap_categories WHERE valid_from <= '2023-09-01' AND coalesce(valid_to > '2023-09-01', true)) AS c
    ON c.category_id = product_category_id
LEFT JOIN (FROM snap_departments WHERE valid_from <= '2023-09-01' AND coalesce(valid_to > '2023-09-01', true)) AS d
    ON d.department_id = category_department_id
