-- The last delivered header of each order.
SELECT *
FROM raw_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY run_ts DESC, order_date DESC NULLS LAST, order_customer_id DESC NULLS LAST, order_status DESC NULLS LAST
) = 1
