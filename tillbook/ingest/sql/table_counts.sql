-- The size of each raw table.
SELECT 'ORDERS' AS table_name, count(*) AS record_count FROM raw_orders
UNION ALL SELECT 'ORDER_ITEMS', count(*) FROM raw_order_items
UNION ALL SELECT 'CUSTOMERS', count(*) FROM raw_customers
UNION ALL SELECT 'PRODUCTS', count(*) FROM raw_products
UNION ALL SELECT 'CATEGORIES', count(*) FROM raw_categories
UNION ALL SELECT 'DEPARTMENTS', count(*) FROM raw_departments
