-- The warehouse runs: every time for which a source table has rows.
SELECT run_ts FROM raw_orders
UNION SELECT run_ts FROM raw_order_items
UNION SELECT run_ts FROM raw_customers
UNION SELECT run_ts FROM raw_products
UNION SELECT run_ts FROM raw_categories
UNION SELECT run_ts FROM raw_departments
