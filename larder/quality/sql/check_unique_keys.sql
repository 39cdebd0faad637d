-- Keys with several holders.
-- uses: explode_menu
SELECT *
FROM (
    SELECT 'event_id' AS rule, id::VARCHAR AS key_value, count(*) AS holders
    FROM bonus_outbox GROUP BY id
    UNION ALL SELECT 'bonus_account', order_user_id, count(*) FROM bonus_users GROUP BY 2
    UNION ALL SELECT 'login', login, count(DISTINCT _id) FROM user_docs GROUP BY 2
    UNION ALL SELECT 'product', product_id, count(DISTINCT restaurant_id)
    FROM explode_menu GROUP BY 2
    UNION ALL SELECT 'order_delivery', order_id, count(DISTINCT delivery_id)
    FROM delivery_records GROUP BY 2
)
WHERE key_value IS NOT NULL AND holders > 1
