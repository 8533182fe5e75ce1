-- Every rule after each run with the incremental fact, and after the last run with the rebuilt fact.
-- uses: declared_rules, accepted_statuses, rows_at_each_run, taken_rows, fact_sales
WITH states AS (
    SELECT run_ts, 'incremental' AS fact_load FROM runs
    UNION ALL SELECT max(run_ts), 'full' FROM runs
),
table_rows AS (
    SELECT run_ts, fact_load, table_name, cells FROM states JOIN rows_at_each_run USING (run_ts)
    UNION ALL
    SELECT run_ts, 'incremental', 'fact_sales', to_json(taken_rows)
    FROM runs JOIN taken_rows ON loaded_at <= run_ts AND coalesce(replaced_at > run_ts, true)
    UNION ALL
    SELECT (SELECT max(run_ts) FROM runs), 'full', 'fact_sales', to_json(fact_sales) FROM fact_sales
),
frequencies AS (
    SELECT run_ts, fact_load, table_name, column_name, cells ->> column_name AS value, count(*) AS n
    FROM table_rows
    JOIN (SELECT DISTINCT table_name, column_name FROM declared_rules) USING (table_name)
    GROUP BY ALL
),
judged AS (
    SELECT *, bool_or(table_name LIKE 'dim%') OVER (PARTITION BY run_ts, fact_load, column_name, value) AS in_dimension
    FROM frequencies
)
SELECT
    run_ts,
    fact_load,
    table_name,
    column_name,
    rule,
    coalesce(sum(n), 0)::BIGINT AS record_count,
    coalesce(sum(CASE
        WHEN value IS NULL THEN if(rule = 'not_null', n, 0)
        WHEN rule = 'unique' AND n > 1 THEN 1
        WHEN rule = 'accepted_values' AND value NOT IN (FROM accepted_statuses) THEN 1
        WHEN rule = 'relationships' AND NOT in_dimension THEN n
    END), 0)::BIGINT AS failures
FROM (FROM states, declared_rules)
LEFT JOIN judged USING (run_ts, fact_load, table_name, column_name)
GROUP BY ALL
