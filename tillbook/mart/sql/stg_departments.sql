-- The latest extract, without audit columns.
SELECT * EXCLUDE (run_ts) FROM raw_departments WHERE run_ts = (SELECT max(run_ts) FROM raw_departments)
