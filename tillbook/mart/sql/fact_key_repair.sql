-- The incrementally loaded rows that gain a key when matched against the final dimensions.
-- uses: fact_incremental
WITH line AS (
    SELECT
        order_item_id, order_id, order_date, order_date_key, order_status, customer_id, product_id,
        quantity, unit_price, gross_sales_amount, net_sales_amount, discount_amount, loaded_at,
        stored
    FROM fact_incremental AS stored
)
SELECT
    order_item_id, order_id, order_date, order_date_key, order_status,
    customer_key, product_key, category_key, department_key,
    line.customer_id, line.product_id, p.category_id, g.department_id,
    customer_fname, customer_lname, customer_city, customer_state, customer_zipcode,
    product_name, product_price AS current_product_price, category_name, department_name,
    quantity, unit_price, gross_sales_amount, net_sales_amount, discount_amount,
    loaded_at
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
WHERE (stored.customer_key IS NULL AND customer_key IS NOT NULL)
    OR (stored.product_key IS NULL AND product_key IS NOT NULL)
    OR (stored.category_key IS NULL AND category_key IS NOT NULL)
    OR (stored.department_key IS NULL AND department_key IS NOT NULL)
