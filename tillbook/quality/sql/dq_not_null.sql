-- Each fact row once for every required column that is null in it.
-- uses: fact_sales, declared_rules
SELECT column_name, order_item_id, order_id, customer_id, product_id, category_id, department_id
FROM (SELECT *, to_json(fact_sales) AS cells FROM fact_sales)
JOIN declared_rules ON (cells ->> column_name) IS NULL
WHERE table_name = 'fact_sales' AND rule = 'not_null'
