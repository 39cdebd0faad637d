-- Valid payment events and the first parent each one lacks.
-- uses: valid_payments, explode_payments, dim_orders, dim_products
SELECT
    event_id,
    order_id AS order_key,
    line_count,
    CASE
        WHEN order_id NOT IN (SELECT order_key FROM dim_orders) THEN 'order'
        WHEN event_id IN (
            SELECT event_id FROM explode_payments ANTI JOIN dim_products USING (product_id)
        ) THEN 'product'
    END AS missing_parent
FROM valid_payments
