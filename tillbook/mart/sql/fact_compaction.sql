-- The rows that the lookback loads leave current, by month and load. Compaction must not change them.
-- uses: fact_late_lookback
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    loaded_at,
    count(*) AS line_count,
    count(DISTINCT order_item_id) AS item_count,
    sum(net_sales_amount) AS net
FROM fact_late_lookback
GROUP BY ALL
