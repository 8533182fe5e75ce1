-- Monthly sales by status, and each status's share of the month.
-- uses: delivered_lines
SELECT *, net::DOUBLE / nullif(sum(net) OVER (PARTITION BY order_month), 0)::DOUBLE AS net_share
FROM (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        order_status,
        count(*) AS line_count,
        count(DISTINCT order_id) AS order_count,
        sum(quantity)::BIGINT AS quantity,
        sum(gross_sales_amount) AS gross,
        sum(net_sales_amount) AS net,
        sum(discount_amount) AS discount
    FROM delivered_lines
    GROUP BY ALL
)
