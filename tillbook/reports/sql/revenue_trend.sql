-- Monthly sales with their change and running total.
-- uses: delivered_lines
WITH months AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        count(*) AS line_count,
        count(DISTINCT order_id) AS order_count,
        sum(quantity)::BIGINT AS quantity,
        sum(gross_sales_amount) AS gross,
        sum(net_sales_amount) AS net,
        sum(discount_amount) AS discount
    FROM delivered_lines
    GROUP BY ALL
)
SELECT
    *,
    net - (SELECT net FROM months WHERE order_month < this.order_month ORDER BY order_month DESC LIMIT 1) AS net_change,
    (SELECT sum(coalesce(net, 0)) FROM months WHERE order_month <= this.order_month) AS running_net
FROM months AS this
