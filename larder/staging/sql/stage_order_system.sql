-- The latest version of each document; ids and JSON spelling aren't stated here.
SELECT collection, _id AS object_id, load_seq, update_ts
FROM (
    SELECT 'users' AS collection, _id, load_seq, update_ts FROM user_docs
    UNION ALL SELECT 'restaurants', _id, load_seq, update_ts FROM restaurant_docs
    UNION ALL SELECT 'orders', _id, load_seq, update_ts FROM order_docs
)
WHERE update_ts > TIMESTAMP '2022-01-01'
QUALIFY row_number() OVER (PARTITION BY collection, _id ORDER BY update_ts DESC, load_seq DESC) = 1
