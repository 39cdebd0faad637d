-- A daily series per restaurant with moving sums.
-- uses: settlement_report
WITH days AS (
    SELECT
        restaurant_id,
        unnest(generate_series(min(settlement_date), max(settlement_date), INTERVAL 1 DAY))::DATE
            AS today
    FROM settlement_report
    GROUP BY restaurant_id
)
SELECT
    restaurant_id,
    today AS settlement_date,
    sum(if(age = 0, orders_total_sum, 0))::DECIMAL(20, 2) AS revenue,
    sum(if(age BETWEEN 0 AND 6, orders_total_sum, 0))::DECIMAL(20, 2) AS revenue_7d,
    sum(if(age BETWEEN 7 AND 13, orders_total_sum, 0))::DECIMAL(20, 2) AS previous_7d,
    sum(if(age BETWEEN 0 AND day(today) - 1, restaurant_reward_sum, 0))::DECIMAL(20, 2)
        AS reward_month_to_date
FROM (
    SELECT *, today - settlement_date AS age FROM days JOIN settlement_report USING (restaurant_id)
)
GROUP BY restaurant_id, today
