-- How many orders share each delivery's second.
-- uses: fct_deliveries, dim_orders
SELECT
    delivery_id,
    courier_id,
    delivery_ts,
    count(order_key) AS matches,
    CASE count(order_key) WHEN 0 THEN 'lost' WHEN 1 THEN 'kept' ELSE 'multiplied' END AS outcome
FROM fct_deliveries LEFT JOIN dim_orders ON order_ts = delivery_ts
GROUP BY delivery_id, courier_id, delivery_ts
