-- The fields of each kind of CSV file, by position.
SELECT *
FROM (VALUES
    ('orders', 1, 'order_id', 'integer'),
    ('orders', 2, 'order_date', 'time'),
    ('orders', 3, 'order_customer_id', 'integer'),
    ('orders', 4, 'order_status', 'text'),
    ('order_items', 1, 'order_item_id', 'integer'),
    ('order_items', 2, 'order_item_order_id', 'integer'),
    ('order_items', 3, 'order_item_product_id', 'integer'),
    ('order_items', 4, 'order_item_quantity', 'integer'),
    ('order_items', 5, 'order_item_subtotal', 'decimal'),
    ('order_items', 6, 'order_item_product_price', 'decimal'),
    ('customers', 1, 'customer_id', 'integer'),
    ('customers', 2, 'customer_fname', 'text'),
    ('customers', 3, 'customer_lname', 'text'),
    ('customers', 4, 'customer_email', 'text'),
    ('customers', 5, 'customer_password', 'text'),
    ('customers', 6, 'customer_street', 'text'),
    ('customers', 7, 'customer_city', 'text'),
    ('customers', 8, 'customer_state', 'text'),
    ('customers', 9, 'customer_zipcode', 'text'),
    ('products', 1, 'product_id', 'integer'),
    ('products', 2, 'product_category_id', 'integer'),
    ('products', 3, 'product_name', 'text'),
    ('products', 4, 'product_description', 'text'),
    ('products', 5, 'product_price', 'decimal'),
    ('products', 6, 'product_image', 'text'),
    ('categories', 1, 'category_id', 'integer'),
    ('categories', 2, 'category_department_id', 'integer'),
    ('categories', 3, 'category_name', 'text'),
    ('departments', 1, 'department_id', 'integer'),
    ('departments', 2, 'department_name', 'text')
) AS layouts (table_name, field_no, column_name, kind)
