-- Each product's three versions, looked up at every instant at which any version starts.
-- uses: dim_products, dim_categories, dim_departments
WITH instants AS (
    SELECT valid_from AS instant FROM dim_products
    UNION SELECT valid_from FROM dim_categories
    UNION SELECT valid_from FROM dim_departments
),
periods AS (
    SELECT
        product_id, product_key, category_key, department_key,
        p.category_id, category_name, c.department_id, department_name,
        min(instant) AS starts
    FROM instants
    JOIN dim_products AS p ON instant >= p.valid_from AND instant < coalesce(p.valid_to, 'infinity')
    LEFT JOIN dim_categories AS c
        ON c.category_id = p.category_id AND instant >= c.valid_from AND instant < coalesce(c.valid_to, 'infinity')
    LEFT JOIN dim_departments AS d
        ON d.department_id = c.department_id AND instant >= d.valid_from AND instant < coalesce(d.valid_to, 'infinity')
    GROUP BY ALL
)
SELECT
    product_id,
    starts AS valid_from,
    lead(starts) OVER (PARTITION BY product_id ORDER BY starts) AS valid_to,
    * EXCLUDE (product_id, starts)
FROM periods
