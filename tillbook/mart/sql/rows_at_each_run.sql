-- The rows of the staging tables, snapshots and dimensions after each run, as JSON objects.
-- uses: runs, dim_customers, dim_products, dim_categories, dim_departments
SELECT runs.run_ts, 'stg_orders' AS table_name, to_json(raw) AS cells
FROM runs JOIN raw_orders AS raw ON raw.run_ts <= runs.run_ts
UNION ALL
SELECT runs.run_ts, 'stg_order_items', to_json(raw)
FROM runs JOIN raw_order_items AS raw ON raw.run_ts <= runs.run_ts
UNION ALL
SELECT runs.run_ts, 'stg_customers', to_json(raw)
FROM runs JOIN raw_customers AS raw
    ON raw.run_ts = (SELECT max(run_ts) FROM raw_customers WHERE run_ts <= runs.run_ts)
UNION ALL
SELECT runs.run_ts, 'stg_products', to_json(raw)
FROM runs JOIN raw_products AS raw
    ON raw.run_ts = (SELECT max(run_ts) FROM raw_products WHERE run_ts <= runs.run_ts)
UNION ALL
SELECT runs.run_ts, 'stg_categories', to_json(raw)
FROM runs JOIN raw_categories AS raw
    ON raw.run_ts = (SELECT max(run_ts) FROM raw_categories WHERE run_ts <= runs.run_ts)
UNION ALL
SELECT runs.run_ts, 'stg_departments', to_json(raw)
FROM runs JOIN raw_departments AS raw
    ON raw.run_ts = (SELECT max(run_ts) FROM raw_departments WHERE run_ts <= runs.run_ts)
UNION ALL
SELECT run_ts, 'snap_customers', to_json(version)
FROM runs JOIN snap_customers AS version ON scd_updated_at <= run_ts
UNION ALL
SELECT run_ts, 'snap_products', to_json(version)
FROM runs JOIN snap_products AS version ON scd_updated_at <= run_ts
UNION ALL
SELECT run_ts, 'snap_categories', to_json(version)
FROM runs JOIN snap_categories AS version ON scd_updated_at <= run_ts
UNION ALL
SELECT run_ts, 'snap_departments', to_json(version)
FROM runs JOIN snap_departments AS version ON scd_updated_at <= run_ts
UNION ALL
SELECT run_ts, 'dim_customers', to_json(version)
FROM runs JOIN dim_customers AS version ON scd_updated_at <= run_ts
UNION ALL
SELECT run_ts, 'dim_products', to_json(version)
FROM runs JOIN dim_products AS version ON scd_updated_at <= run_ts
UNION ALL
SELECT run_ts, 'dim_categories', to_json(version)
FROM runs JOIN dim_categories AS version ON scd_updated_at <= run_ts
UNION ALL
SELECT run_ts, 'dim_departments', to_json(version)
FROM runs JOIN dim_departments AS version ON scd_updated_at <= run_ts
