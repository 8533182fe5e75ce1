-- The mark before and after each run. The latest candidate is always taken, so it sets the mark.
-- uses: runs, fact_at_each_run
WITH latest AS (
    SELECT run_ts, (SELECT max(order_date) FROM fact_at_each_run WHERE loaded_at = run_ts) AS latest_date FROM runs
),
marks AS (
    SELECT run_ts, max(coalesce(latest_date, '1900-01-01')) OVER (ORDER BY run_ts) AS mark_after FROM latest
)
SELECT run_ts, lag(mark_after) OVER (ORDER BY run_ts) AS mark_before, mark_after FROM marks
