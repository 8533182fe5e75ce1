-- The fully rebuilt fact, loaded for the last delivery of orders.
-- uses: matched_lines
SELECT * EXCLUDE (line_run_ts, header_run_ts), (SELECT max(run_ts) FROM raw_orders) AS loaded_at FROM matched_lines
