-- Each order as the three systems see it.
-- uses: dim_orders, fct_product_sales, fct_deliveries
SELECT
    order_key,
    order_status,
    paid_sum,
    coalesce(delivered, 0) AS deliveries,
    delivered_sum,
    CASE
        WHEN order_status IS NULL THEN 'unknown_order'
        WHEN order_status = 'CANCELLED' AND paid_sum IS NULL AND deliveries = 0 THEN 'cancelled'
        WHEN order_status = 'CANCELLED' THEN 'cancelled_with_activity'
        WHEN paid_sum IS NULL THEN 'no_payment'
        WHEN deliveries = 0 THEN 'no_delivery'
        WHEN deliveries > 1 THEN 'several_deliveries'
        WHEN abs(delivered_sum - paid_sum) < 1 THEN 'ok'
        ELSE 'amount_differs'
    END AS verdict
FROM dim_orders
LEFT JOIN (
    SELECT order_key, sum(total_sum)::DECIMAL(20, 2) AS paid_sum FROM fct_product_sales GROUP BY 1
) USING (order_key)
FULL JOIN (
    SELECT
        order_id AS order_key,
        count(*) AS delivered,
        sum(order_sum)::DECIMAL(20, 2) AS delivered_sum
    FROM fct_deliveries
    GROUP BY 1
) USING (order_key)
