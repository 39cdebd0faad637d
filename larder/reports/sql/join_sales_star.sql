-- Sales with their order, restaurant, product and customer.
-- uses: fct_product_sales, dim_orders, dim_restaurants, dim_products, dim_users
SELECT
    order_key, product_id, order_status, order_ts::DATE AS order_date, restaurant_id,
    restaurant_name, product_name, user_id, user_login, count, total_sum, bonus_payment, bonus_grant
FROM fct_product_sales
JOIN dim_orders USING (order_key)
JOIN dim_restaurants USING (restaurant_id)
JOIN (SELECT product_id, product_name FROM dim_products) USING (product_id)
LEFT JOIN (
    SELECT user_id, arg_min(user_login, load_seq) AS user_login
    FROM dim_users JOIN user_docs ON login = user_login AND name IS NOT NULL
    GROUP BY user_id
) USING (user_id)
