-- The accepted lines of the order_items files, typed.
-- uses: csv_accepted_lines
SELECT
    f[1]::BIGINT AS order_item_id,
    f[2]::BIGINT AS order_item_order_id,
    f[3]::BIGINT AS order_item_product_id,
    f[4]::BIGINT AS order_item_quantity,
    f[5]::DECIMAL(10, 2) AS order_item_subtotal,
    f[6]::DECIMAL(10, 2) AS order_item_product_price,
    file_name
FROM csv_accepted_lines
WHERE table_name = 'order_items'
