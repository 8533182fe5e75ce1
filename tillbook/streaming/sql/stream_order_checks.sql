-- The failures of the order tests in each delivery.
-- uses: accepted_statuses
SELECT
    run_ts,
    count(*) AS row_count,
    count(*) - count(order_id) AS null_ids,
    count(*) - count(order_date) AS null_dates,
    count(*) - count(order_customer_id) AS null_customers,
    count(*) - count(order_status) AS null_statuses,
    count(*) FILTER (order_status NOT IN (FROM accepted_statuses)) AS bad_statuses,
    count(order_id) FILTER (sighting > 1) AS repeated_ids
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY run_ts) AS sighting FROM raw_orders)
GROUP BY ALL
