-- Child keys without a parent.
-- uses: explode_payments, explode_menu, courier_payloads
WITH order_versions AS (SELECT DISTINCT * FROM order_docs),
records AS (SELECT DISTINCT * FROM delivery_records)
SELECT relation, key AS missing_key, count(*) AS child_rows
FROM (
    SELECT 'order_restaurant' AS relation, 'restaurant' AS kind, restaurant.id AS key
    FROM order_versions
    UNION ALL SELECT 'order_user', 'user', order_user.id FROM order_versions
    UNION ALL SELECT 'account_user', 'user', order_user_id FROM bonus_users
    UNION ALL SELECT 'delivery_order', 'order', order_id FROM records
    UNION ALL SELECT 'delivery_courier', 'courier', courier_id FROM records
    UNION ALL SELECT 'line_order', 'order', order_id FROM explode_payments
    UNION ALL SELECT 'line_product', 'product', product_id FROM explode_payments
) ANTI JOIN (
    SELECT 'restaurant' AS kind, _id AS key FROM restaurant_docs
    UNION SELECT 'user', _id FROM user_docs
    UNION SELECT 'order', _id FROM order_docs
    UNION SELECT 'courier', courier_id FROM courier_payloads
    UNION SELECT 'product', product_id FROM explode_menu
) USING (kind, key)
WHERE key IS NOT NULL
GROUP BY relation, key
