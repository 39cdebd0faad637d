-- The three best-selling products per restaurant and month.
-- uses: join_sales_star
SELECT
    restaurant_id,
    date_trunc('month', order_date)::DATE AS sales_month,
    (row_number() OVER (
        PARTITION BY restaurant_id, sales_month ORDER BY sum(total_sum) DESC, product_id
    ))::INTEGER AS place,
    product_id,
    product_name,
    sum(count)::BIGINT AS units,
    sum(total_sum)::DECIMAL(20, 2) AS revenue,
    sum(total_sum)::DOUBLE
        / nullif(sum(sum(total_sum)) OVER (PARTITION BY restaurant_id, sales_month), 0)
        AS revenue_share
FROM join_sales_star
WHERE order_status = 'CLOSED'
GROUP BY restaurant_id, sales_month, product_id, product_name
QUALIFY place <= 3
