-- Customers by the month of their first order and the months since.
-- uses: dim_orders, fct_product_sales
WITH placed AS (
    SELECT
        *,
        date_trunc('month', min(order_ts) OVER (PARTITION BY user_id))::DATE AS cohort_month,
        (SELECT sum(total_sum) FROM fct_product_sales s WHERE s.order_key = o.order_key) AS paid
    FROM dim_orders o
    WHERE order_status = 'CLOSED'
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_ts::DATE)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT user_id) AS active_users,
    count(*) AS orders_count,
    coalesce(sum(paid), 0)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT user_id) / cohort_size AS retention
FROM placed
JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY 1)
    USING (cohort_month)
GROUP BY 1, 2, 3
