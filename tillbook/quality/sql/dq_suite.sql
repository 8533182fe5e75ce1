-- Every rule on the final tables and the rebuilt fact.
-- uses: rule_results
SELECT table_name, column_name, rule, failures, failures = 0 AS passed FROM rule_results WHERE fact_load = 'full'
