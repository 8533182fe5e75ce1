-- The ten products with the greatest net in each year and category.
-- uses: fact_sales
WITH sold AS (
    SELECT
        year(order_date)::INT AS order_year,
        category_id,
        product_id,
        count(*) AS line_count,
        sum(net_sales_amount) AS net
    FROM fact_sales
    WHERE category_id IS NOT NULL AND net_sales_amount IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_year,
    category_id,
    (row_number() OVER (PARTITION BY order_year, category_id ORDER BY net DESC, product_id))::INT AS sales_rank,
    product_id,
    line_count,
    net,
    sum(net) OVER (PARTITION BY order_year, category_id) AS category_net
FROM sold
QUALIFY sales_rank <= 10
