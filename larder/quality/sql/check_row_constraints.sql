-- Every broken row rule.
-- uses: explode_menu
SELECT DISTINCT *
FROM (
    SELECT 'user_docs' AS source, load_seq AS row_id, 0 AS position, unnest([
        if(name IS NULL, 'name_null', NULL),
        if(login IS NULL, 'login_null', NULL)
    ]) AS rule FROM user_docs
    UNION ALL SELECT 'restaurant_docs', load_seq, 0, unnest([
        if(name IS NULL, 'name_null', NULL),
        if(length(name) > 255, 'name_length', NULL)
    ]) FROM restaurant_docs
    UNION ALL SELECT 'restaurant_docs', load_seq, position, unnest([
        if(product_id IS NULL, 'product_id_null', NULL),
        if(product_name IS NULL, 'product_name_null', NULL),
        if(price IS NULL, 'price_null', NULL),
        if(price < 0 OR price > 999000000.99, 'price_range', NULL)
    ]) FROM explode_menu
    UNION ALL SELECT 'order_docs', load_seq, 0, unnest([
        if(order_date IS NULL, 'date_null', NULL),
        if(year(order_date) < 2022 OR year(order_date) > 2499, 'year_range', NULL),
        if(final_status IS NULL, 'status_null', NULL),
        if(restaurant.id IS NULL, 'restaurant_null', NULL),
        if(order_user.id IS NULL, 'user_null', NULL)
    ]) FROM order_docs
    UNION ALL SELECT 'bonus_ranks', id, 0, unnest([
        if(bonus_percent < 0, 'percent_range', NULL),
        if(min_payment_threshold < 0, 'threshold_range', NULL)
    ]) FROM bonus_ranks
)
WHERE rule IS NOT NULL
