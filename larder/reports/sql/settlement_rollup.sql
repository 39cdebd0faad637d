-- Settlements summed by restaurant and month, with subtotals.
-- uses: settlement_report
SELECT
    ['restaurant_month', 'restaurant', 'month', 'total'][
        grouping(restaurant_id, settlement_month) + 1
    ] AS level,
    restaurant_id,
    settlement_month,
    count(*) AS settled_days,
    sum(orders_count)::BIGINT AS orders_count,
    sum(orders_total_sum)::DECIMAL(20, 2) AS orders_total_sum,
    sum(order_processing_fee)::DECIMAL(20, 2) AS order_processing_fee,
    sum(restaurant_reward_sum)::DECIMAL(20, 2) AS restaurant_reward_sum
FROM (
    SELECT *, date_trunc('month', settlement_date)::DATE AS settlement_month FROM settlement_report
)
GROUP BY CUBE (restaurant_id, settlement_month)
HAVING count(*) > 0
