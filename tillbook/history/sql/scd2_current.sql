-- Each customer's open version and when the source last sent the customer.
-- uses: snap_customers
SELECT
    version.* EXCLUDE (scd_id, scd_updated_at, valid_to),
    (SELECT count(*) FROM snap_customers WHERE customer_id = version.customer_id) AS version_count,
    seen.last_seen_at,
    seen.last_seen_at = (SELECT max(run_ts) FROM raw_customers) AS in_last_extract
FROM snap_customers AS version
JOIN (SELECT customer_id, max(run_ts) AS last_seen_at FROM raw_customers GROUP BY ALL) AS seen USING (customer_id)
WHERE valid_to IS NULL
