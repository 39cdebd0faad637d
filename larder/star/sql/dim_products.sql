-- The first valid entry of each product among named restaurants.
-- uses: explode_menu
SELECT
    product_id,
    restaurant_id,
    product_name,
    price AS product_price,
    date_trunc('second', update_ts) AS active_from,
    TIMESTAMP '2099-12-31' AS active_to
FROM explode_menu
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND price BETWEEN 0 AND 999000000.99
    AND restaurant_id IN (SELECT _id FROM restaurant_docs WHERE name IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_seq, position) = 1
