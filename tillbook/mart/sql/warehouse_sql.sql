-- The rows that are current after each run, by quarter, state and department of the versions they point to.
-- uses: runs, taken_rows, dim_customers, dim_products, dim_categories, dim_departments
SELECT
    run_ts,
    year(order_date_key)::INT AS calendar_year,
    quarter(order_date_key)::INT AS calendar_quarter,
    c.customer_state,
    d.department_id,
    d.department_name,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT p.product_id) AS product_count,
    count(DISTINCT g.category_id) AS category_count,
    sum(net_sales_amount) AS net
FROM runs
JOIN taken_rows ON loaded_at <= run_ts AND coalesce(replaced_at > run_ts, true)
LEFT JOIN dim_customers AS c USING (customer_key)
LEFT JOIN dim_products AS p USING (product_key)
LEFT JOIN dim_categories AS g USING (category_key)
LEFT JOIN dim_departments AS d USING (department_key)
GROUP BY ALL
