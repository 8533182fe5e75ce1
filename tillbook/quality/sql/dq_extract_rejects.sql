-- The null ids and the ids with disagreeing rows in each master extract.
WITH extracts (table_name, run_ts, id_value, whole_row) AS (
    SELECT 'raw_customers', run_ts, customer_id, to_json(tracked)
    FROM (SELECT * EXCLUDE (customer_password, updated_at) FROM raw_customers) AS tracked
    UNION ALL SELECT 'raw_products', run_ts, product_id, to_json(raw_products) FROM raw_products
    UNION ALL SELECT 'raw_categories', run_ts, category_id, to_json(raw_categories) FROM raw_categories
    UNION ALL SELECT 'raw_departments', run_ts, department_id, to_json(raw_departments) FROM raw_departments
)
SELECT
    table_name,
    run_ts,
    id_value,
    if(id_value IS NULL, 'null_id', 'disagreeing_rows') AS reason,
    count(*) AS row_count,
    count(DISTINCT whole_row) AS variant_count
FROM extracts
GROUP BY table_name, run_ts, id_value
HAVING id_value IS NULL OR variant_count > 1
