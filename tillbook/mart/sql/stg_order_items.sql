-- All delivered rows, without audit columns.
SELECT * EXCLUDE (run_ts) FROM raw_order_items
