-- However extracts are batched, the history is that of the batch job.
-- uses: snap_products
SELECT * FROM snap_products
