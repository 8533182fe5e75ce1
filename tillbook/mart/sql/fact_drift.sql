-- The order items with a row that only the incremental or only the rebuilt fact has.
-- uses: fact_incremental, fact_sales
WITH stored AS (SELECT * EXCLUDE (loaded_at) FROM fact_incremental),
rebuilt AS (SELECT * EXCLUDE (loaded_at) FROM fact_sales),
unmatched AS ((FROM stored EXCEPT ALL FROM rebuilt) UNION ALL (FROM rebuilt EXCEPT ALL FROM stored)),
totals AS (
    SELECT
        order_item_id,
        count(*) FILTER (side = -1) AS stored_rows,
        count(*) FILTER (side = 1) AS rebuilt_rows,
        coalesce(sum(side * net_sales_amount), 0) AS net_difference
    FROM (SELECT *, -1 AS side FROM stored UNION ALL SELECT *, 1 FROM rebuilt)
    GROUP BY ALL
)
SELECT
    order_item_id,
    CASE
        WHEN stored_rows = 0 THEN 'missing'
        WHEN stored_rows != rebuilt_rows THEN 'row_count'
        ELSE 'values'
    END AS reason,
    stored_rows,
    rebuilt_rows,
    net_difference
FROM totals
SEMI JOIN unmatched ON unmatched.order_item_id IS NOT DISTINCT FROM totals.order_item_id
