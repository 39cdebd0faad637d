-- The latest version of each order, with its times cut to the second.
-- uses: flat_order_versions
SELECT * REPLACE (
    date_trunc('second', order_date) AS order_date, date_trunc('second', update_ts) AS update_ts
)
FROM (
    FROM flat_order_versions
    QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY update_ts DESC, load_seq DESC) = 1
)
