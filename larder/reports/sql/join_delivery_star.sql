-- Deliveries with their courier, month and order.
-- uses: fct_deliveries, dim_couriers, dim_orders
SELECT
    delivery_id, order_id, courier_id, courier_name, delivery_ts,
    date_trunc('month', delivery_ts)::DATE AS delivery_month, rate, order_sum, tip_sum,
    restaurant_id, order_status, order_ts,
    date_diff('second', order_ts, delivery_ts) AS seconds_taken
FROM fct_deliveries
JOIN dim_couriers USING (courier_id)
LEFT JOIN dim_orders ON order_key = order_id
