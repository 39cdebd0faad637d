-- Orders numbered as they first arrived.
SELECT
    _id AS order_key,
    row_number() OVER (ORDER BY min(load_seq)) AS id,
    min(load_seq) AS first_load_seq
FROM order_docs
GROUP BY _id
