-- Null and unknown parents in each natural-key relationship.
-- uses: stg_orders, stg_order_items, stg_customers, stg_products, stg_categories, stg_departments
WITH children (relationship, id, found) AS (
    SELECT 'orders_customers', order_customer_id,
        EXISTS (FROM stg_customers WHERE customer_id = order_customer_id)
    FROM stg_orders
    UNION ALL
    SELECT 'order_items_orders', order_item_order_id,
        EXISTS (FROM stg_orders WHERE order_id = order_item_order_id)
    FROM stg_order_items
    UNION ALL
    SELECT 'order_items_products', order_item_product_id,
        EXISTS (FROM stg_products WHERE product_id = order_item_product_id)
    FROM stg_order_items
    UNION ALL
    SELECT 'products_categories', product_category_id,
        EXISTS (FROM stg_categories WHERE category_id = product_category_id)
    FROM stg_products
    UNION ALL
    SELECT 'categories_departments', category_department_id,
        EXISTS (FROM stg_departments WHERE department_id = category_department_id)
    FROM stg_categories
),
relationships AS (
    SELECT unnest([
        'orders_customers', 'order_items_orders', 'order_items_products',
        'products_categories', 'categories_departments'
    ]) AS relationship
)
SELECT
    relationship,
    count(found) AS child_rows,
    count(found) - count(id) AS null_references,
    count(id) FILTER (NOT found) AS orphans,
    count(DISTINCT id) FILTER (NOT found) AS missing_ids
FROM relationships
LEFT JOIN children USING (relationship)
GROUP BY ALL
