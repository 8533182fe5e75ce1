-- The statuses outside the accepted ones.
-- uses: accepted_statuses
SELECT order_status, count(*) AS row_count
FROM raw_orders
WHERE order_status NOT IN (FROM accepted_statuses)
GROUP BY ALL
