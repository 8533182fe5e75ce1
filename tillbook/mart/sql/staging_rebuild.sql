-- Rows, nulls and different values of every column of the staging tables that have rows.
-- uses: stg_orders, stg_order_items, stg_customers, stg_products, stg_categories, stg_departments
WITH cells AS (
    SELECT 'stg_orders' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_order_items' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_items)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_customers' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_products' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_categories' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_categories)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_departments' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_departments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(*) AS record_count,
    count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count
FROM cells
GROUP BY ALL
