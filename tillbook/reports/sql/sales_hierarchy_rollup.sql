-- Sales at each level of the hierarchy at order time.
-- uses: fact_sales
SELECT
    CASE bit_count(grouping(department_id, category_id, product_id))
        WHEN 0 THEN 'product' WHEN 1 THEN 'category' WHEN 2 THEN 'department' ELSE 'total'
    END AS grain,
    department_id,
    category_id,
    product_id,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS quantity,
    sum(gross_sales_amount) AS gross,
    sum(net_sales_amount) AS net,
    sum(discount_amount) AS discount
FROM fact_sales
GROUP BY ROLLUP (department_id, category_id, product_id)
