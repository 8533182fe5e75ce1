-- New and changed ids for each snapshot and each run that opened a version in it.
-- uses: snap_customers, snap_products, snap_categories, snap_departments
WITH versions (table_name, id, run_ts) AS (
    SELECT 'snap_customers', customer_id, valid_from FROM snap_customers
    UNION ALL SELECT 'snap_products', product_id, valid_from FROM snap_products
    UNION ALL SELECT 'snap_categories', category_id, valid_from FROM snap_categories
    UNION ALL SELECT 'snap_departments', department_id, valid_from FROM snap_departments
),
opened AS (
    SELECT
        table_name,
        run_ts,
        count(*) AS version_count,
        (SELECT count(DISTINCT id) FROM versions WHERE table_name = run.table_name AND run_ts < run.run_ts) AS earlier,
        (SELECT count(DISTINCT id) FROM versions WHERE table_name = run.table_name AND run_ts <= run.run_ts) AS known
    FROM versions AS run
    GROUP BY table_name, run_ts
)
SELECT
    table_name,
    run_ts,
    known - earlier AS new_ids,
    version_count - new_ids AS changed_ids,
    known AS known_ids,
    changed_ids / nullif(earlier, 0) AS changed_share
FROM opened
