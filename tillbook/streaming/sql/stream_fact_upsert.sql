-- The last delivered line of each order item, with its order's last delivered header.
-- uses: matched_lines
SELECT * EXCLUDE (line_run_ts, header_run_ts), line_run_ts AS loaded_at
FROM matched_lines
WHERE order_item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY
        line_run_ts DESC, order_id DESC, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
        net_sales_amount DESC NULLS LAST, unit_price DESC NULLS LAST,
        header_run_ts DESC, order_date DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST
) = 1
