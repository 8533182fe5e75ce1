-- The product versions with lines sold at another price than the catalogue's.
-- uses: fact_sales
SELECT
    product_id,
    product_key,
    current_product_price,
    count(difference) AS compared_lines,
    count(*) FILTER (difference != 0) AS mismatched_lines,
    min(order_date) FILTER (difference != 0) AS first_order_date,
    max(order_date) FILTER (difference != 0) AS last_order_date,
    sum(coalesce(quantity, 0)::DECIMAL(20, 0) * difference) AS amount_difference
FROM (SELECT *, unit_price - current_product_price AS difference FROM fact_sales)
GROUP BY ALL
HAVING mismatched_lines > 0
