-- Net for every calendar day, with its moving and year-earlier figures.
-- uses: delivered_lines, dim_dates
WITH days AS (
    SELECT order_date_key, count(DISTINCT order_id) AS order_count, coalesce(sum(net_sales_amount), 0) AS net
    FROM dim_dates
    LEFT JOIN delivered_lines USING (order_date_key)
    GROUP BY ALL
)
SELECT
    *,
    sum(net) OVER (ORDER BY order_date_key RANGE INTERVAL 6 DAYS PRECEDING) AS net_7_days,
    sum(net) OVER (PARTITION BY last_day(order_date_key) ORDER BY order_date_key) AS net_month_to_date,
    (SELECT net FROM days WHERE order_date_key = this.order_date_key - 364) AS net_year_before
FROM days AS this
