-- Sales by the department of order time and the product's department today.
-- uses: fact_sales
SELECT
    fact_sales.department_id AS department_id_then,
    c.department_id AS department_id_now,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS quantity,
    sum(gross_sales_amount) AS gross,
    sum(net_sales_amount) AS net,
    sum(discount_amount) AS discount
FROM fact_sales
LEFT JOIN (FROM dim_products WHERE valid_to IS NULL) AS p USING (product_id)
LEFT JOIN (FROM dim_categories WHERE valid_to IS NULL) AS c ON c.category_id = p.category_id
GROUP BY ALL
