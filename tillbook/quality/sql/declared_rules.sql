-- The data tests. Key columns must be unique and present, required columns present.
WITH tested (table_name, key_columns, required_columns) AS (VALUES
    ('stg_orders', ['order_id'], ['order_date', 'order_customer_id', 'order_status']),
    ('stg_order_items', ['order_item_id'], [
        'order_item_order_id', 'order_item_product_id', 'order_item_quantity',
        'order_item_subtotal', 'order_item_product_price']),
    ('stg_customers', ['customer_id'], []),
    ('stg_products', ['product_id'], ['product_category_id', 'product_name', 'product_price']),
    ('stg_categories', ['category_id'], ['category_department_id', 'category_name']),
    ('stg_departments', ['department_id'], ['department_name']),
    ('snap_customers', ['scd_id'], ['customer_id', 'valid_from']),
    ('snap_products', ['scd_id'], ['product_id', 'valid_from']),
    ('snap_categories', ['scd_id'], ['category_id', 'valid_from']),
    ('snap_departments', ['scd_id'], ['department_id', 'valid_from']),
    ('dim_customers', ['customer_key', 'scd_id'], ['customer_id', 'valid_from']),
    ('dim_products', ['product_key', 'scd_id'], [
        'product_id', 'category_id', 'product_name', 'product_price', 'valid_from']),
    ('dim_categories', ['category_key', 'scd_id'], ['category_id', 'department_id', 'category_name', 'valid_from']),
    ('dim_departments', ['department_key', 'scd_id'], ['department_id', 'department_name', 'valid_from']),
    ('fact_sales', ['order_item_id'], [
        'order_id', 'order_date', 'order_date_key', 'order_status',
        'customer_key', 'product_key', 'category_key', 'department_key',
        'quantity', 'unit_price', 'gross_sales_amount', 'net_sales_amount'])
)
SELECT table_name, unnest(key_columns) AS column_name, 'unique' AS rule FROM tested
UNION ALL SELECT table_name, unnest(key_columns || required_columns), 'not_null' FROM tested
UNION ALL SELECT 'fact_sales', key_columns[1], 'relationships' FROM tested WHERE table_name LIKE 'dim%'
UNION ALL SELECT 'stg_orders', 'order_status', 'accepted_values'
