-- Each order's newest correction, or else its last delivered header.
-- uses: latest_headers
WITH corrected AS (
    SELECT
        order_id, order_date, order_customer_id, order_status, correction_id,
        count(DISTINCT correction_id) OVER (PARTITION BY order_id) AS correction_count
    FROM order_corrections
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY correction_id DESC) = 1
)
SELECT * FROM corrected
UNION ALL
SELECT * EXCLUDE (run_ts), NULL, 0 FROM latest_headers ANTI JOIN corrected USING (order_id)
