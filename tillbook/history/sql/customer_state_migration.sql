-- Changes of state, counted by year.
-- uses: customer_address_changes
SELECT
    year(changed_at)::INT AS move_year,
    old_state,
    new_state,
    count(*) AS move_count,
    count(DISTINCT customer_id) AS customer_count
FROM customer_address_changes
WHERE old_state IS DISTINCT FROM new_state
GROUP BY ALL
