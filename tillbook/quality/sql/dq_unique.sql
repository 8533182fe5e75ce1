-- The ids that a staging table repeats.
-- uses: stg_orders, stg_order_items, stg_customers, stg_products, stg_categories, stg_departments
WITH staged (table_name, id_value, whole_row) AS (
    SELECT 'stg_orders', order_id, to_json(stg_orders) FROM stg_orders
    UNION ALL SELECT 'stg_order_items', order_item_id, to_json(stg_order_items) FROM stg_order_items
    UNION ALL SELECT 'stg_customers', customer_id, to_json(stg_customers) FROM stg_customers
    UNION ALL SELECT 'stg_products', product_id, to_json(stg_products) FROM stg_products
    UNION ALL SELECT 'stg_categories', category_id, to_json(stg_categories) FROM stg_categories
    UNION ALL SELECT 'stg_departments', department_id, to_json(stg_departments) FROM stg_departments
)
SELECT table_name, id_value, count(*) AS row_count, count(DISTINCT whole_row) AS variant_count
FROM staged
WHERE id_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
