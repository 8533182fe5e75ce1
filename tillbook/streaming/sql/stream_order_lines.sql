-- However the two streams interleave, the pairs are those of a plain join.
-- uses: delivered_lines
SELECT * EXCLUDE (line_run_ts, header_run_ts) FROM delivered_lines
