-- Each run's test results, summed up by table.
-- uses: rule_results
SELECT
    run_ts,
    table_name,
    max(record_count) AS record_count,
    count(*) AS rule_count,
    count(*) FILTER (failures > 0) AS failed_rules,
    sum(failures)::BIGINT AS failures
FROM rule_results
WHERE fact_load = 'incremental'
GROUP BY ALL
