-- The last accepted line of each order and product.
-- uses: explode_payments, payment_candidates
SELECT
    order_key, product_id, quantity AS count, price, product_cost AS total_sum,
    bonus_payment, bonus_grant
FROM explode_payments JOIN payment_candidates USING (event_id)
WHERE missing_parent IS NULL
QUALIFY row_number() OVER (
    PARTITION BY order_key, product_id ORDER BY event_id DESC, position DESC
) = 1
