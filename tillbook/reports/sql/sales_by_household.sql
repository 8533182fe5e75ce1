-- Sales per group of linked accounts.
-- uses: delivered_lines, linked_customer_accounts
SELECT
    coalesce(group_id, customer_id) AS household_id,
    count(DISTINCT customer_id) AS buying_accounts,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS quantity,
    sum(gross_sales_amount) AS gross,
    sum(net_sales_amount) AS net,
    sum(discount_amount) AS discount
FROM delivered_lines
LEFT JOIN linked_customer_accounts USING (customer_id)
GROUP BY ALL
