-- Each order item as the last run that found it inside the seven-day window took it.
-- uses: runs, fact_at_each_run
WITH keyed AS (
    SELECT * FROM fact_at_each_run WHERE order_item_id IS NOT NULL
),
keyed_marks AS (
    WITH latest AS (
        SELECT run_ts, (SELECT max(order_date) FROM keyed WHERE loaded_at = run_ts) AS latest_date FROM runs
    ),
    marks AS (
        SELECT run_ts, max(coalesce(latest_date, '1900-01-01')) OVER (ORDER BY run_ts) AS mark_after FROM latest
    )
    SELECT run_ts, lag(mark_after) OVER (ORDER BY run_ts) AS mark_before, mark_after FROM marks
)
SELECT keyed.*
FROM keyed
JOIN keyed_marks ON run_ts = loaded_at
WHERE mark_before IS NULL OR order_date >= mark_before - INTERVAL 168 HOURS
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_item_id)
