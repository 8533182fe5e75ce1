-- The rebuilt fact after the lines of corrected orders have been merged into it.
-- uses: fact_sales
WITH headers AS (
    SELECT * FROM order_corrections QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY correction_id DESC) = 1
),
line AS (
    SELECT
        order_item_id, order_id, order_date, order_date::DATE AS order_date_key, order_status,
        order_customer_id AS customer_id, order_item_product_id AS product_id,
        order_item_quantity AS quantity, order_item_product_price AS unit_price,
        try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(18, 2)) AS gross_sales_amount,
        order_item_subtotal AS net_sales_amount,
        try_cast(gross_sales_amount::DECIMAL(20, 2) - net_sales_amount AS DECIMAL(18, 2)) AS discount_amount
    FROM raw_order_items
    JOIN headers ON order_id = order_item_order_id
    WHERE order_item_id IS NOT NULL
),
delta AS (
    SELECT
        order_item_id, order_id, order_date, order_date_key, order_status,
        customer_key, product_key, category_key, department_key,
        line.customer_id, line.product_id, p.category_id, g.department_id,
        customer_fname, customer_lname, customer_city, customer_state, customer_zipcode,
        product_name, product_price AS current_product_price, category_name, department_name,
        quantity, unit_price, gross_sales_amount, net_sales_amount, discount_amount,
        (SELECT max(run_ts) FROM order_corrections) AS loaded_at
    FROM line
    LEFT JOIN dim_customers AS c
        ON c.customer_id = line.customer_id
        AND order_date >= c.valid_from AND order_date < coalesce(c.valid_to, '9999-12-31')
    LEFT JOIN dim_products AS p
        ON p.product_id = line.product_id
        AND order_date >= p.valid_from AND order_date < coalesce(p.valid_to, '9999-12-31')
    LEFT JOIN dim_categories AS g
        ON g.category_id = p.category_id
        AND order_date >= g.valid_from AND order_date < coalesce(g.valid_to, '9999-12-31')
    LEFT JOIN dim_departments AS d
        ON d.department_id = g.department_id
        AND order_date >= d.valid_from AND order_date < coalesce(d.valid_to, '9999-12-31')
)
SELECT *, 'kept' AS merge_action FROM fact_sales ANTI JOIN delta USING (order_item_id)
UNION ALL SELECT *, 'replaced' FROM delta SEMI JOIN fact_sales USING (order_item_id)
UNION ALL SELECT *, 'inserted' FROM delta ANTI JOIN fact_sales USING (order_item_id)
