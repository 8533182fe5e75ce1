-- Every line with every header of its order, the measures, and when each of the two was delivered.
SELECT
    order_item_id,
    order_id,
    order_date,
    order_date::DATE AS order_date_key,
    order_status,
    order_customer_id AS customer_id,
    order_item_product_id AS product_id,
    order_item_quantity AS quantity,
    order_item_product_price AS unit_price,
    try_cast(order_item_quantity::DECIMAL(20, 0) * order_item_product_price AS DECIMAL(18, 2)) AS gross_sales_amount,
    order_item_subtotal AS net_sales_amount,
    try_cast(gross_sales_amount::DECIMAL(20, 2) - net_sales_amount AS DECIMAL(18, 2)) AS discount_amount,
    raw_order_items.run_ts AS line_run_ts,
    raw_orders.run_ts AS header_run_ts
FROM raw_order_items
JOIN raw_orders ON order_id = order_item_order_id
