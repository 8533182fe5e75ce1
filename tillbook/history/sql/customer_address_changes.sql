-- Adjoining customer versions with different addresses.
-- uses: snap_customers
SELECT
    later.customer_id,
    later.valid_from AS changed_at,
    earlier.customer_street AS old_street,
    earlier.customer_city AS old_city,
    earlier.customer_state AS old_state,
    earlier.customer_zipcode AS old_zipcode,
    later.customer_street AS new_street,
    later.customer_city AS new_city,
    later.customer_state AS new_state,
    later.customer_zipcode AS new_zipcode
FROM snap_customers AS earlier
JOIN snap_customers AS later ON later.customer_id = earlier.customer_id AND later.valid_from = earlier.valid_to
WHERE old_street IS DISTINCT FROM new_street
    OR old_city IS DISTINCT FROM new_city
    OR old_state IS DISTINCT FROM new_state
    OR old_zipcode IS DISTINCT FROM new_zipcode
