-- Deliveries grouped wherever no gap exceeds two hours.
-- uses: fct_deliveries
WITH gaps AS (
    SELECT
        *,
        delivery_ts > lag(delivery_ts) OVER (PARTITION BY courier_id ORDER BY delivery_ts)
            + INTERVAL 2 HOURS AS after_break
    FROM fct_deliveries
)
SELECT
    courier_id,
    min(delivery_ts) AS shift_start,
    max(delivery_ts) AS shift_end,
    count(*) AS deliveries,
    sum(coalesce(order_sum, 0))::DECIMAL(20, 2) AS orders_total_sum,
    sum(coalesce(tip_sum, 0))::DECIMAL(20, 2) AS tips_sum
FROM (
    SELECT
        *,
        count(*) FILTER (after_break) OVER (PARTITION BY courier_id ORDER BY delivery_ts) AS shift
    FROM gaps
)
GROUP BY courier_id, shift
