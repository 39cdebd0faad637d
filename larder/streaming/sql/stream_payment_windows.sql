-- Payments per hour, for every quarter hour.
-- uses: valid_payments, typed_payment_lines
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT event_id) AS payments,
    coalesce(sum(product_cost), 0)::DECIMAL(20, 2) AS product_cost,
    coalesce(sum(bonus_payment), 0)::DECIMAL(20, 2) AS bonus_payment,
    coalesce(sum(bonus_grant), 0)::DECIMAL(20, 2) AS bonus_grant
FROM (
    SELECT
        event_id,
        time_bucket(INTERVAL 15 MINUTES, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM valid_payments
)
LEFT JOIN typed_payment_lines USING (event_id)
GROUP BY window_start
