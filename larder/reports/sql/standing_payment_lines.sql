-- The last line sent for each order and product.
-- uses: explode_payments
SELECT *
FROM explode_payments
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_id ORDER BY event_id DESC, position DESC
) = 1
