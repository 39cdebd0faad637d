-- Closed orders with their deliveries within 90 minutes.
-- uses: project_deliveries
SELECT DISTINCT
    _id AS order_key, order_date, delivery_id, delivery_ts, delivery_id IS NOT NULL AS on_time
FROM order_docs
LEFT JOIN project_deliveries
    ON order_id = _id AND delivery_id IS NOT NULL
    AND delivery_ts BETWEEN order_date AND order_date + INTERVAL 90 MINUTES
WHERE final_status = 'CLOSED' AND order_date IS NOT NULL
