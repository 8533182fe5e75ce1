-- Sales without a surrogate key, by the first key that is missing and the cause.
-- uses: fact_sales
WITH blamed AS (
    SELECT 'customer_key' AS column_name, customer_id AS id, * FROM fact_sales WHERE customer_key IS NULL
    UNION ALL
    SELECT 'product_key', product_id, * FROM fact_sales WHERE product_key IS NULL
    UNION ALL
    SELECT 'category_key', category_id, * FROM fact_sales WHERE category_key IS NULL AND product_key IS NOT NULL
    UNION ALL
    SELECT 'department_key', department_id, * FROM fact_sales WHERE department_key IS NULL AND category_key IS NOT NULL
)
SELECT
    column_name,
    CASE WHEN order_date IS NULL THEN 'undated' WHEN id IS NULL THEN 'null_id' ELSE 'no_version' END AS cause,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS quantity,
    sum(gross_sales_amount) AS gross,
    sum(net_sales_amount) AS net,
    sum(discount_amount) AS discount
FROM blamed
GROUP BY ALL
