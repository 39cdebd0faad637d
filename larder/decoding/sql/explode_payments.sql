-- The lines of valid payment events.
-- uses: valid_payments, typed_payment_lines
SELECT
    event_id, position, event_ts, user_id, order_id, order_date,
    product_id, product_name, price, quantity, product_cost, bonus_payment, bonus_grant
FROM valid_payments JOIN typed_payment_lines USING (event_id)
