-- What each restaurant is owed per day.
-- uses: fct_product_sales, dim_orders, dim_restaurants
SELECT *
FROM (
    SELECT
        restaurant_id,
        restaurant_name,
        order_ts::DATE AS settlement_date,
        count(DISTINCT order_key)::INTEGER AS orders_count,
        try_cast(sum(total_sum) AS DECIMAL(14, 2)) AS orders_total_sum,
        try_cast(sum(bonus_payment) AS DECIMAL(14, 2)) AS orders_bonus_payment_sum,
        try_cast(sum(bonus_grant) AS DECIMAL(14, 2)) AS orders_bonus_granted_sum,
        try_cast(round(sum(total_sum) * 0.25, 2) AS DECIMAL(14, 2)) AS order_processing_fee,
        try_cast(
            round(sum(total_sum) * 0.75 - sum(bonus_payment), 2) AS DECIMAL(14, 2)
        ) AS restaurant_reward_sum
    FROM fct_product_sales
    JOIN dim_orders USING (order_key)
    JOIN dim_restaurants USING (restaurant_id)
    WHERE order_status = 'CLOSED'
    GROUP BY 1, 2, 3
)
WHERE COLUMNS(*) IS NOT NULL AND restaurant_reward_sum >= 0 AND length(restaurant_name) <= 255
