-- The control totals of the eight sales reports over the incrementally loaded fact, and of the two change reports.
-- uses: fact_incremental, product_category_movement, customer_address_changes
WITH sales_reports(report_name) AS (
    VALUES ('sales_by_customer'), ('sales_by_city'), ('sales_by_state'), ('sales_by_product'), ('sales_by_category'),
        ('sales_by_department'), ('customer_segments_history'), ('revenue_trend')
),
report_rows AS (
    SELECT report_name, groups, count(*) AS line_count, count(DISTINCT order_id) AS order_count, sum(amount) AS net
    FROM (
        SELECT
            order_id,
            net_sales_amount AS amount,
            [customer_id::VARCHAR, customer_fname, customer_lname] AS sales_by_customer,
            [customer_state, customer_city] AS sales_by_city,
            [customer_state] AS sales_by_state,
            [product_id::VARCHAR, product_name] AS sales_by_product,
            [category_id::VARCHAR, category_name] AS sales_by_category,
            [department_id::VARCHAR, department_name] AS sales_by_department,
            [year(order_date)::VARCHAR, customer_state] AS customer_segments_history,
            [date_trunc('month', order_date)::VARCHAR] AS revenue_trend
        FROM fact_incremental
    ) UNPIVOT (groups FOR report_name IN (COLUMNS(* EXCLUDE (order_id, amount))))
    GROUP BY ALL
)
SELECT
    report_name,
    count(line_count) AS row_count,
    count(DISTINCT groups[1]) AS subject_count,
    sum(line_count)::BIGINT AS line_total,
    sum(order_count)::BIGINT AS order_total,
    sum(net) AS net_total,
    max(net) AS greatest_net
FROM sales_reports LEFT JOIN report_rows USING (report_name)
GROUP BY ALL
UNION ALL
SELECT 'product_category_movement', count(*), count(DISTINCT product_id), NULL, NULL, NULL, NULL
FROM product_category_movement
UNION ALL
SELECT 'customer_address_changes', count(*), count(DISTINCT customer_id), NULL, NULL, NULL, NULL
FROM customer_address_changes
