-- The accepted lines of the orders files, typed.
-- uses: csv_accepted_lines
SELECT
    f[1]::BIGINT AS order_id,
    trim(f[2])::TIMESTAMP AS order_date,
    f[3]::BIGINT AS order_customer_id,
    f[4] AS order_status,
    file_name
FROM csv_accepted_lines
WHERE table_name = 'orders'
