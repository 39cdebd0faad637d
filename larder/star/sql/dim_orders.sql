-- The latest loadable version of each order.
-- uses: order_candidates
SELECT
    _id AS order_key,
    final_status AS order_status,
    restaurant.id AS restaurant_id,
    order_user.id AS user_id,
    date_trunc('second', order_date) AS order_ts
FROM order_candidates
WHERE missing_parent IS NULL
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC, load_seq DESC) = 1
