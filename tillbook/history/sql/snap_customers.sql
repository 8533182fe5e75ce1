-- One version for each extract in which a customer first appears or differs from the extract before.
WITH agreed AS (
    SELECT *
    FROM (SELECT DISTINCT * EXCLUDE (customer_password, updated_at) FROM raw_customers WHERE customer_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY customer_id, run_ts) = 1
),
changed AS (
    SELECT *
    FROM agreed
    WINDOW extracts AS (PARTITION BY customer_id ORDER BY run_ts)
    QUALIFY row_number() OVER extracts = 1
        OR customer_fname IS DISTINCT FROM lag(customer_fname) OVER extracts
        OR customer_lname IS DISTINCT FROM lag(customer_lname) OVER extracts
        OR customer_email IS DISTINCT FROM lag(customer_email) OVER extracts
        OR customer_street IS DISTINCT FROM lag(customer_street) OVER extracts
        OR customer_city IS DISTINCT FROM lag(customer_city) OVER extracts
        OR customer_state IS DISTINCT FROM lag(customer_state) OVER extracts
        OR customer_zipcode IS DISTINCT FROM lag(customer_zipcode) OVER extracts
)
SELECT
    customer_id,
    customer_fname,
    customer_lname,
    customer_email,
    customer_street,
    customer_city,
    customer_state,
    customer_zipcode,
    md5(customer_id || '-' || strftime(run_ts, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
    run_ts AS scd_updated_at,
    run_ts AS valid_from,
    lead(run_ts) OVER (PARTITION BY customer_id ORDER BY run_ts) AS valid_to
FROM changed
