-- One version for each agreed extract row whose edit time is later than all before it.
WITH agreed AS (
    SELECT *
    FROM (
        SELECT DISTINCT * EXCLUDE (customer_password, customer_street, customer_zipcode)
        FROM raw_customers
        WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY customer_id, run_ts) = 1
)
SELECT
    * EXCLUDE (updated_at, run_ts),
    updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY customer_id ORDER BY run_ts) AS valid_to,
    run_ts
FROM agreed AS sent
WHERE NOT EXISTS (
    FROM agreed AS earlier
    WHERE earlier.customer_id = sent.customer_id
        AND earlier.run_ts < sent.run_ts
        AND earlier.updated_at >= sent.updated_at
)
