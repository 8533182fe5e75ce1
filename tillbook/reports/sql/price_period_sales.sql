-- Unbroken runs of product versions with one price, and the sales keyed to those versions.
-- uses: fact_sales
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY product_id ORDER BY valid_from)
            - row_number() OVER (PARTITION BY product_id, product_price ORDER BY valid_from) AS island
    FROM dim_products
),
periods AS (
    SELECT
        numbered.product_id,
        min(valid_from) AS valid_from,
        nullif(max(coalesce(valid_to, 'infinity')), 'infinity') AS valid_to,
        product_price,
        count(order_id) AS line_count,
        coalesce(sum(quantity), 0)::BIGINT AS quantity,
        coalesce(sum(net_sales_amount), 0) AS net
    FROM numbered
    LEFT JOIN fact_sales USING (product_key)
    GROUP BY numbered.product_id, product_price, island
)
SELECT
    product_id,
    valid_from,
    valid_to,
    product_price,
    lag(product_price) OVER (PARTITION BY product_id ORDER BY valid_from) AS previous_price,
    line_count,
    quantity,
    net
FROM periods
