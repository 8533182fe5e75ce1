-- Buyers and sales per year and state at order time.
-- uses: fact_sales
SELECT
    year(order_date)::INT AS order_year,
    customer_state AS segment,
    count(DISTINCT customer_id) AS buyer_count,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS quantity,
    sum(gross_sales_amount) AS gross,
    sum(net_sales_amount) AS net,
    sum(discount_amount) AS discount
FROM fact_sales
GROUP BY ALL
