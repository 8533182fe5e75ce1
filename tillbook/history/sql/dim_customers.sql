-- The customer versions, the first of each backdated, under their surrogate keys.
-- uses: snap_customers
WITH backdated AS (
    SELECT
        *,
        if(valid_from = min(valid_from) OVER (PARTITION BY customer_id), TIMESTAMP '1900-01-01', valid_from) AS starts
    FROM snap_customers
)
SELECT
    md5(customer_id || '-' || strftime(starts, '%Y-%m-%d %H:%M:%S.%g')) AS customer_key,
    customer_id,
    customer_fname,
    customer_lname,
    customer_email,
    customer_street,
    customer_city,
    customer_state,
    customer_zipcode,
    starts AS valid_from,
    valid_to,
    scd_id,
    scd_updated_at
FROM backdated
