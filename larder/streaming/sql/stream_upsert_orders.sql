-- The latest version of each order.
SELECT
    _id AS order_key, load_seq, update_ts, order_date, final_status,
    restaurant.id AS restaurant_id, order_user.id AS user_id
FROM order_docs
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC, load_seq DESC) = 1
