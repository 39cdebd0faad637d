-- The pay for each delivery under both schemes.
-- uses: fct_deliveries
WITH tiers (tier, lowest, below, share, floor) AS (
    VALUES
        (1, '-inf'::DOUBLE, 4::DOUBLE, 0.05, 100),
        (2, '-inf', 4.5, 0.07, 150),
        (3, '-inf', 4.9, 0.08, 175),
        (4, 4.9, 'inf', 0.10, 200)
)
SELECT
    delivery_id,
    courier_id,
    date_trunc('month', delivery_ts)::DATE AS delivery_month,
    rate,
    order_sum,
    tip_sum,
    coalesce(
        arg_min(greatest(order_sum * share, floor), tier) FILTER (order_sum * share <> floor), 200
    )::DECIMAL(14, 2) AS coded_pay,
    arg_min(greatest(order_sum * share, floor), tier)::DECIMAL(14, 2) AS documented_pay
FROM fct_deliveries JOIN tiers ON rate >= lowest AND rate < below
GROUP BY 1, 2, 3, 4, 5, 6
