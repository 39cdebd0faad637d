-- Fee income and courier cost per month.
-- uses: settlement_rollup, courier_ledger_backfill
SELECT
    settlement_month,
    coalesce(sold.orders_total_sum, 0)::DECIMAL(20, 2) AS orders_total_sum,
    coalesce(order_processing_fee, 0)::DECIMAL(20, 2) AS fee_income,
    coalesce(restaurant_reward_sum, 0)::DECIMAL(20, 2) AS restaurant_payout,
    coalesce(rewarded, 0)::DECIMAL(20, 2) AS courier_payout,
    coalesce(tipped, 0)::DECIMAL(20, 2) AS tips,
    (fee_income + tips - courier_payout)::DECIMAL(20, 2) AS margin
FROM (SELECT * FROM settlement_rollup WHERE level = 'month') sold
FULL JOIN (
    SELECT
        make_date(settlement_year, ledger.settlement_month, 1) AS settlement_month,
        sum(courier_reward_sum) AS rewarded,
        sum(courier_tips_sum) AS tipped
    FROM courier_ledger_backfill ledger
    GROUP BY 1
) USING (settlement_month)
