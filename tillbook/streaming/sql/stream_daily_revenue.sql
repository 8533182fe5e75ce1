-- Daily sales by department over all lines.
-- uses: fact_sales
SELECT
    order_date_key,
    department_id,
    count(*) AS line_count,
    sum(quantity)::BIGINT AS quantity,
    sum(gross_sales_amount) AS gross,
    sum(net_sales_amount) AS net
FROM fact_sales
GROUP BY ALL
