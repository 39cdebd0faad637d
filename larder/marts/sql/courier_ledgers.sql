-- The three ledgers, which differ in the deliveries they group and the scheme they pay by.
-- uses: tiered_payout, dim_couriers
WITH entries AS (
    SELECT *, 'monthly' AS ledger, delivery_month AS period, coded_pay AS pay, 0.95 AS pay_kept
    FROM tiered_payout
    UNION ALL
    SELECT *, 'coded', NULL, coded_pay, 0.95 FROM tiered_payout WHERE month(delivery_month) = 2
    UNION ALL
    SELECT *, 'documented', NULL, documented_pay, 1.00
    FROM tiered_payout
    WHERE delivery_month = DATE '2023-02-01'
),
totals AS (
    SELECT
        ledger,
        courier_id,
        max(delivery_month) AS latest,
        count(*) AS n,
        sum(rate::BIGINT) AS stars,
        sum(coalesce(order_sum, 0)) AS delivered,
        sum(pay) AS paid,
        sum(coalesce(tip_sum, 0)) AS tips,
        sum(pay * pay_kept + coalesce(tip_sum, 0) * 0.95) AS reward
    FROM entries
    GROUP BY ledger, courier_id, period
)
SELECT *
FROM (
    SELECT
        ledger,
        courier_id,
        courier_name,
        year(latest)::INTEGER AS settlement_year,
        month(latest)::INTEGER AS settlement_month,
        n::INTEGER AS orders_count,
        try_cast(round(delivered, 2) AS DECIMAL(14, 2)) AS orders_total_sum,
        ((sign(stars) * ((200 * abs(stars) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(14, 2)
            AS rate_avg,
        try_cast(round(delivered * 0.25, 2) AS DECIMAL(14, 2)) AS order_processing_fee,
        try_cast(paid AS DECIMAL(14, 2)) AS courier_order_sum,
        try_cast(round(tips, 2) AS DECIMAL(14, 2)) AS courier_tips_sum,
        try_cast(round(reward, 2) AS DECIMAL(14, 2)) AS courier_reward_sum
    FROM totals JOIN dim_couriers USING (courier_id)
)
WHERE COLUMNS('_(sum|avg|fee)$') >= 0 AND length(courier_name) <= 255
