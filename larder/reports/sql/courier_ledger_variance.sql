-- Rewards under both pay schemes per courier and month.
-- uses: tiered_payout
SELECT
    courier_id,
    delivery_month,
    count(*) AS deliveries,
    round(sum(coded_pay + coalesce(tip_sum, 0)) * 0.95, 2)::DECIMAL(20, 2) AS coded_reward,
    round(sum(documented_pay + coalesce(tip_sum, 0) * 0.95), 2)::DECIMAL(20, 2)
        AS documented_reward,
    (coded_reward - documented_reward)::DECIMAL(20, 2) AS difference,
    count(*) FILTER (coded_pay <> documented_pay) AS repriced_deliveries
FROM tiered_payout
GROUP BY courier_id, delivery_month
