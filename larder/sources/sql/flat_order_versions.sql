-- Each order version once, with the required fields it lacks.
SELECT DISTINCT
    load_seq,
    _id AS order_key,
    order_date,
    final_status,
    restaurant.id AS restaurant_id,
    order_user.id AS user_id,
    update_ts,
    concat_ws(
        ',',
        if(order_date IS NULL, 'order_date', NULL),
        if(final_status IS NULL, 'final_status', NULL),
        if(restaurant.id IS NULL, 'restaurant_id', NULL),
        if(order_user.id IS NULL, 'user_id', NULL)
    ) AS missing
FROM order_docs
