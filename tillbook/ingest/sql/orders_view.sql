-- The raw orders without their delivery time.
SELECT * EXCLUDE (run_ts) FROM raw_orders
