-- The seconds of finished orders and of deliveries.
-- uses: project_deliveries
SELECT
    ts,
    year(ts)::SMALLINT AS year,
    month(ts)::SMALLINT AS month,
    day(ts)::SMALLINT AS day,
    strftime(ts, '%H:%M:%S') AS time,
    ts::DATE AS date
FROM (
    SELECT date_trunc('second', order_date) AS ts
    FROM order_docs
    WHERE final_status IN ('CLOSED', 'CANCELLED')
    UNION SELECT date_trunc('second', delivery_ts) FROM project_deliveries
)
WHERE year(ts) BETWEEN 2022 AND 2499
