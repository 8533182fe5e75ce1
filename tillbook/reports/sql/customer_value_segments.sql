-- Buyers graded into fifths by how many others have a smaller value.
-- uses: delivered_lines
WITH buyers AS (
    SELECT
        customer_id,
        max(order_date) AS last_order_date,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(net_sales_amount), 0) AS net
    FROM delivered_lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY net) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
