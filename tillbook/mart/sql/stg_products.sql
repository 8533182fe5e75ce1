-- The latest extract, without audit columns.
SELECT * EXCLUDE (run_ts) FROM raw_products WHERE run_ts = (SELECT max(run_ts) FROM raw_products)
