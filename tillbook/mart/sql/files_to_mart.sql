-- Sales by department straight from the accepted CSV lines, in which every id has one version.
-- uses: csv_accepted_lines
WITH products AS (
    SELECT *
    FROM (SELECT DISTINCT f[1]::BIGINT AS id, f[2]::BIGINT AS parent, f[3], f[4], f[5]::DECIMAL(10, 2), f[6]
          FROM csv_accepted_lines WHERE table_name = 'products')
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
categories AS (
    SELECT *
    FROM (SELECT DISTINCT f[1]::BIGINT AS id, f[2]::BIGINT AS parent, f[3]
          FROM csv_accepted_lines WHERE table_name = 'categories')
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
departments AS (
    SELECT *
    FROM (SELECT DISTINCT f[1]::BIGINT AS id, f[2] AS name
          FROM csv_accepted_lines WHERE table_name = 'departments')
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
headers AS (
    SELECT f[1]::BIGINT AS order_id, trim(f[2])::TIMESTAMP AS order_date
    FROM csv_accepted_lines
    WHERE table_name = 'orders'
),
items AS (
    SELECT
        f[2]::BIGINT AS order_id,
        f[3]::BIGINT AS product_id,
        f[4]::BIGINT AS quantity,
        try_cast(quantity::DECIMAL(20, 0) * f[6]::DECIMAL(10, 2) AS DECIMAL(18, 2)) AS gross_sales_amount,
        f[5]::DECIMAL(10, 2) AS net_sales_amount,
        try_cast(gross_sales_amount::DECIMAL(20, 2) - net_sales_amount AS DECIMAL(18, 2)) AS discount_amount
    FROM csv_accepted_lines
    WHERE table_name = 'order_items'
)
SELECT
    categories.parent AS department_id,
    departments.name AS department_name,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS quantity,
    sum(gross_sales_amount) AS gross,
    sum(net_sales_amount) AS net,
    sum(discount_amount) AS discount
FROM items
JOIN headers USING (order_id)
LEFT JOIN products ON products.id = if(order_date >= '1900-01-01' AND order_date < '9999-12-31', product_id, NULL)
LEFT JOIN categories ON categories.id = products.parent
LEFT JOIN departments ON departments.id = categories.parent
GROUP BY ALL
