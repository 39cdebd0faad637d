-- Pairs of products that share at least three baskets.
-- uses: fct_product_sales, dim_orders
WITH items AS (
    SELECT order_key, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM fct_product_sales JOIN dim_orders USING (order_key)
    WHERE order_status = 'CLOSED'
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS baskets_both,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT order_key) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.order_key = b.order_key AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
