-- One version for each extract in which a product first appears or differs from the extract before.
WITH agreed AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM raw_products WHERE product_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY product_id, run_ts) = 1
),
changed AS (
    SELECT *
    FROM agreed
    WINDOW extracts AS (PARTITION BY product_id ORDER BY run_ts)
    QUALIFY row_number() OVER extracts = 1
        OR product_category_id IS DISTINCT FROM lag(product_category_id) OVER extracts
        OR product_name IS DISTINCT FROM lag(product_name) OVER extracts
        OR product_description IS DISTINCT FROM lag(product_description) OVER extracts
        OR product_price IS DISTINCT FROM lag(product_price) OVER extracts
        OR product_image IS DISTINCT FROM lag(product_image) OVER extracts
)
SELECT
    product_id,
    product_category_id,
    product_name,
    product_description,
    product_price,
    product_image,
    md5(product_id || '-' || strftime(run_ts, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
    run_ts AS scd_updated_at,
    run_ts AS valid_from,
    lead(run_ts) OVER (PARTITION BY product_id ORDER BY run_ts) AS valid_to
FROM changed
