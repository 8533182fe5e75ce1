-- Raw lines weighed by m, the number of headers that their order has.
WITH weighed AS (
    SELECT
        run_ts,
        coalesce(order_item_subtotal, 0) AS net,
        (SELECT count(*) FROM raw_orders WHERE order_id = order_item_order_id) AS m
    FROM raw_order_items
)
SELECT
    run_ts,
    count(*) AS raw_rows,
    count(*) FILTER (m = 0) AS dropped_rows,
    sum(greatest(m - 1, 0))::BIGINT AS extra_rows,
    sum(m)::BIGINT AS fact_rows,
    sum(net) AS raw_net,
    sum(if(m = 0, net, 0)) AS dropped_net,
    sum(greatest(m - 1, 0) * net) AS extra_net,
    sum(m * net) AS fact_net
FROM weighed
GROUP BY ALL
