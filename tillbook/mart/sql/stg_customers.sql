-- The latest extract, without audit columns.
SELECT * EXCLUDE (run_ts, updated_at) FROM raw_customers WHERE run_ts = (SELECT max(run_ts) FROM raw_customers)
