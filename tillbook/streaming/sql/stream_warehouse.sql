-- Sales of the fully rebuilt fact by month, state and department.
-- uses: fact_sales
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    customer_state,
    department_id,
    department_name,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS quantity,
    sum(gross_sales_amount) AS gross,
    sum(net_sales_amount) AS net,
    sum(discount_amount) AS discount
FROM fact_sales
GROUP BY ALL
