-- For every run (loaded_at), the fact that a full rebuild from the deliveries up to then would give.
-- uses: runs, delivered_lines, dim_customers, dim_products, dim_categories, dim_departments
SELECT
    order_item_id, order_id, order_date, order_date_key, order_status,
    customer_key, product_key, category_key, department_key,
    line.customer_id, line.product_id, p.category_id, g.department_id,
    customer_fname, customer_lname, customer_city, customer_state, customer_zipcode,
    product_name, product_price AS current_product_price, category_name, department_name,
    quantity, unit_price, gross_sales_amount, net_sales_amount, discount_amount,
    run_ts AS loaded_at
FROM runs
JOIN delivered_lines AS line ON greatest(line_run_ts, header_run_ts) <= run_ts
LEFT JOIN dim_customers AS c
    ON c.customer_id = line.customer_id AND c.scd_updated_at <= run_ts
    AND order_date >= c.valid_from AND order_date < if(c.valid_to <= run_ts, c.valid_to, '9999-12-31')
LEFT JOIN dim_products AS p
    ON p.product_id = line.product_id AND p.scd_updated_at <= run_ts
    AND order_date >= p.valid_from AND order_date < if(p.valid_to <= run_ts, p.valid_to, '9999-12-31')
LEFT JOIN dim_categories AS g
    ON g.category_id = p.category_id AND g.scd_updated_at <= run_ts
    AND order_date >= g.valid_from AND order_date < if(g.valid_to <= run_ts, g.valid_to, '9999-12-31')
LEFT JOIN dim_departments AS d
    ON d.department_id = g.department_id AND d.scd_updated_at <= run_ts
    AND order_date >= d.valid_from AND order_date < if(d.valid_to <= run_ts, d.valid_to, '9999-12-31')
