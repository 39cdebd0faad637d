-- The rows of the three document collections, copies included.
SELECT 'user_docs' AS source, load_seq, fetched_at, _id, update_ts FROM user_docs
UNION ALL SELECT 'restaurant_docs', load_seq, fetched_at, _id, update_ts FROM restaurant_docs
UNION ALL SELECT 'order_docs', load_seq, fetched_at, _id, update_ts FROM order_docs
