-- The marks and row counts of each incremental run.
-- uses: high_water_marks, taken_rows
SELECT
    run_ts,
    mark_before,
    (SELECT count(*) FROM fact_at_each_run WHERE loaded_at = run_ts) AS candidate_count,
    (SELECT count(*) FROM taken_rows WHERE loaded_at = run_ts) AS taken_count,
    (SELECT count(*) FROM taken_rows WHERE replaced_at = run_ts) AS replaced_count,
    (
        SELECT count(*) FROM taken_rows WHERE loaded_at <= run_ts AND coalesce(replaced_at > run_ts, true)
    ) AS stored_count,
    mark_after
FROM high_water_marks
