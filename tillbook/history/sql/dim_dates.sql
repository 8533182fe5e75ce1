-- Every day from the first order to the last.
SELECT
    day::DATE AS order_date_key,
    year(day)::INT AS calendar_year,
    quarter(day)::INT AS calendar_quarter,
    month(day)::INT AS calendar_month,
    day(day)::INT AS day_of_month,
    isodow(day)::INT AS iso_weekday
FROM (
    SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY)) AS day
    FROM raw_orders
)
