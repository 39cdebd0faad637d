-- Runs of successive menus that offer a product at one price.
-- uses: explode_menu
WITH menus AS (
    SELECT
        max(load_seq) AS load_seq,
        row_number() OVER later AS number,
        lead(update_ts, 1, TIMESTAMP '2099-12-31') OVER later AS replaced_at
    FROM restaurant_docs
    WHERE menu IS NOT NULL
    GROUP BY _id, update_ts
    WINDOW later AS (PARTITION BY _id ORDER BY update_ts)
),
offers AS (
    SELECT *
    FROM explode_menu JOIN menus USING (load_seq)
    WHERE product_id IS NOT NULL AND price BETWEEN 0 AND 999000000.99
    QUALIFY row_number() OVER (PARTITION BY load_seq, product_id ORDER BY position) = 1
)
SELECT
    restaurant_id, product_id,
    min(update_ts) AS active_from, arg_max(replaced_at, number) AS active_to, price
FROM (
    SELECT
        *,
        number - row_number() OVER (
            PARTITION BY restaurant_id, product_id, price ORDER BY number
        ) AS run
    FROM offers
)
GROUP BY restaurant_id, product_id, price, run
