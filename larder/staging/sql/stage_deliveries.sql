-- The latest delivery record of each order; ids and JSON spelling aren't stated here.
SELECT order_id AS object_id, load_seq, delivery_id, date_trunc('second', fetched_at) AS update_ts
FROM delivery_records
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_seq DESC) = 1
