-- Per restaurant and product, the first name and the last price written.
-- uses: explode_menu
SELECT
    restaurant_id,
    product_id,
    first(product_name ORDER BY load_seq, position) AS product_name,
    last(price ORDER BY load_seq, position) AS price,
    last(update_ts ORDER BY load_seq, position) AS update_ts
FROM explode_menu
WHERE product_id IS NOT NULL
GROUP BY restaurant_id, product_id
