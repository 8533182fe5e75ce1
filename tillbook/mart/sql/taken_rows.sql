-- Every row that an incremental run takes, and the later run, if any, that replaces it.
-- uses: fact_at_each_run, high_water_marks
WITH taken AS (
    SELECT fact_at_each_run.*
    FROM fact_at_each_run
    JOIN high_water_marks ON run_ts = loaded_at
    WHERE mark_before IS NULL OR order_date > mark_before
)
SELECT
    *,
    (
        SELECT min(later.loaded_at)
        FROM taken AS later
        WHERE later.order_item_id = taken.order_item_id AND later.loaded_at > taken.loaded_at
    ) AS replaced_at
FROM taken
