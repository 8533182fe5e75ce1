-- The accepted lines of the customers files, typed.
-- uses: csv_accepted_lines
SELECT
    f[1]::BIGINT AS customer_id,
    f[2] AS customer_fname,
    f[3] AS customer_lname,
    f[4] AS customer_email,
    f[5] AS customer_password,
    f[6] AS customer_street,
    f[7] AS customer_city,
    f[8] AS customer_state,
    f[9] AS customer_zipcode,
    file_name
FROM csv_accepted_lines
WHERE table_name = 'customers'
