-- Daily sales by department of the fact loaded with a lookback.
-- uses: fact_late_lookback
SELECT
    order_date_key,
    department_id,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS quantity,
    sum(gross_sales_amount) AS gross,
    sum(net_sales_amount) AS net,
    sum(discount_amount) AS discount
FROM fact_late_lookback
GROUP BY ALL
