-- Sales per category at order time.
-- uses: fact_sales
SELECT
    category_id,
    category_name,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS quantity,
    sum(gross_sales_amount) AS gross,
    sum(net_sales_amount) AS net,
    sum(discount_amount) AS discount
FROM fact_sales
GROUP BY ALL
