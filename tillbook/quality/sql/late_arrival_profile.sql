-- Orders by how far they lie behind the latest date of earlier deliveries.
WITH marks AS (
    SELECT run_ts, (SELECT max(order_date) FROM raw_orders WHERE raw_orders.run_ts < delivery.run_ts) AS mark
    FROM (SELECT DISTINCT run_ts FROM raw_orders) AS delivery
)
SELECT
    run_ts,
    CASE
        WHEN order_date IS NULL THEN 'undated'
        WHEN order_date < mark - INTERVAL 720 HOURS THEN 'older'
        WHEN order_date < mark - INTERVAL 168 HOURS THEN 'within_30_days'
        WHEN order_date <= mark THEN 'within_7_days'
        ELSE 'on_time'
    END AS lateness,
    mark,
    count(*) AS row_count,
    count(DISTINCT order_id) AS order_count,
    min(order_date) AS earliest_order_date
FROM raw_orders
JOIN marks USING (run_ts)
GROUP BY ALL
