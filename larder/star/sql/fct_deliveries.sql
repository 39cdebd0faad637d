-- The first loadable record of each delivery.
-- uses: project_deliveries, dim_couriers
SELECT
    delivery_id,
    order_id,
    courier_id,
    address,
    date_trunc('second', d.delivery_ts) AS delivery_ts,
    d.rate::DOUBLE AS rate,
    d.order_sum::DECIMAL(14, 6) AS order_sum,
    d.tip_sum::DECIMAL(14, 6) AS tip_sum
FROM project_deliveries d JOIN dim_couriers USING (courier_id)
WHERE problem IS NULL AND year(d.delivery_ts) BETWEEN 2022 AND 2499
    AND coalesce(abs(d.order_sum::BIGINT), 0) < 100000000
    AND coalesce(abs(d.tip_sum), 0) < 100000000
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY load_seq) = 1
