-- Buyers and net by month of first purchase and months since.
-- uses: delivered_lines
WITH purchases AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM delivered_lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date_key)::INT AS month_offset,
    cohort_size,
    count(DISTINCT customer_id) AS buyer_count,
    coalesce(sum(net_sales_amount), 0) AS net,
    buyer_count / cohort_size AS retention
FROM purchases
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size
