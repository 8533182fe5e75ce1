-- Groups of accounts, by following shared emails and addresses until nothing new is reached.
WITH RECURSIVE contacts AS (
    SELECT DISTINCT
        customer_id,
        nullif(translate(
            trim(COLUMNS('customer_(email|street|city|state|zipcode)'), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ), '') AS '\1'
    FROM raw_customers
    WHERE customer_id IS NOT NULL
),
ties (one, other) AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY email) FROM contacts WHERE contains(email, '@')
    UNION
    SELECT customer_id, min(customer_id) OVER (PARTITION BY street, city, state, zipcode)
    FROM contacts
    WHERE street || city || state || zipcode IS NOT NULL
),
links AS (SELECT one, other FROM ties UNION SELECT other, one FROM ties),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM contacts
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
