-- What the last extract did to each customer, read off the finished history.
-- uses: snap_customers
WITH sent AS (
    SELECT customer_id, run_ts, count(*) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (customer_password, updated_at) FROM raw_customers)
    WHERE customer_id IS NOT NULL AND run_ts = (SELECT max(run_ts) FROM raw_customers)
    GROUP BY ALL
),
open_now AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS versions FROM snap_customers QUALIFY valid_to IS NULL
)
SELECT
    coalesce(sent.customer_id, open_now.customer_id) AS customer_id,
    CASE
        WHEN sent.variants IS NULL THEN 'absent'
        WHEN sent.variants > 1 THEN 'rejected'
        WHEN open_now.valid_from < sent.run_ts THEN 'unchanged'
        WHEN open_now.versions = 1 THEN 'insert'
        ELSE 'update'
    END AS merge_action,
    if(merge_action = 'update', concat_ws(
        ',',
        if(ended.customer_fname IS DISTINCT FROM open_now.customer_fname, 'customer_fname', NULL),
        if(ended.customer_lname IS DISTINCT FROM open_now.customer_lname, 'customer_lname', NULL),
        if(ended.customer_email IS DISTINCT FROM open_now.customer_email, 'customer_email', NULL),
        if(ended.customer_street IS DISTINCT FROM open_now.customer_street, 'customer_street', NULL),
        if(ended.customer_city IS DISTINCT FROM open_now.customer_city, 'customer_city', NULL),
        if(ended.customer_state IS DISTINCT FROM open_now.customer_state, 'customer_state', NULL),
        if(ended.customer_zipcode IS DISTINCT FROM open_now.customer_zipcode, 'customer_zipcode', NULL)
    ), NULL) AS changed_columns,
    coalesce(open_now.versions, 0) AS version_count,
    open_now.valid_from
FROM sent
FULL JOIN open_now ON open_now.customer_id = sent.customer_id
LEFT JOIN snap_customers AS ended ON ended.customer_id = sent.customer_id AND ended.valid_to = sent.run_ts
