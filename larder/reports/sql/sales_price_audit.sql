-- Sales that weren't charged the menu price.
-- uses: fct_product_sales, dim_orders, product_price_history
SELECT
    s.order_key, s.product_id, o.restaurant_id, order_ts,
    s.price AS charged_price, h.price AS menu_price,
    ((s.price - h.price)::DECIMAL(20, 2) * count)::DECIMAL(20, 2) AS overcharge
FROM fct_product_sales s
JOIN dim_orders o USING (order_key)
LEFT JOIN product_price_history h
    ON h.restaurant_id = o.restaurant_id AND h.product_id = s.product_id
    AND active_from <= order_ts AND order_ts < active_to
WHERE s.price IS DISTINCT FROM h.price
