-- Product pairs in at least three orders, by brute force.
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS order_count
    FROM (SELECT DISTINCT order_item_order_id AS order_id, order_item_product_id AS product_id FROM raw_order_items)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
pairs AS (
    SELECT
        a.product_id AS product_a,
        b.product_id AS product_b,
        count(*) AS pair_orders,
        a.order_count AS orders_a,
        b.order_count AS orders_b
    FROM baskets AS a
    JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM pairs
WHERE pair_orders >= 3
