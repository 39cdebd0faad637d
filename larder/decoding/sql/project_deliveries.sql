-- Typed delivery records and their first faulty field.
SELECT
    * EXCLUDE (sum_sent, tip_sent),
    CASE
        WHEN delivery_id IS NULL THEN 'delivery_id'
        WHEN order_id IS NULL THEN 'order_id'
        WHEN courier_id IS NULL THEN 'courier_id'
        WHEN address IS NULL THEN 'address'
        WHEN delivery_ts IS NULL THEN 'delivery_ts'
        WHEN rate IS NULL THEN 'rate'
        WHEN order_sum IS NULL AND sum_sent THEN 'order_sum'
        WHEN tip_sum IS NULL AND tip_sent THEN 'tip_sum'
    END AS problem
FROM (
    SELECT DISTINCT
        load_seq,
        delivery_id,
        order_id,
        CASE WHEN r.order_ts ~ '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$'
            THEN try_cast(r.order_ts AS TIMESTAMP) END AS order_ts,
        courier_id,
        address,
        CASE WHEN r.delivery_ts ~ '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$'
            THEN try_cast(r.delivery_ts AS TIMESTAMP) END AS delivery_ts,
        CASE WHEN r.rate ~ '^-?\d+$' THEN try_cast(r.rate AS INTEGER) END AS rate,
        CASE WHEN r.order_sum ~ '^-?\d+$' THEN try_cast(r.order_sum AS INTEGER) END AS order_sum,
        CASE WHEN r.tip_sum ~ '^-?\d+(\.\d+)?$'
            THEN try_cast(r.tip_sum AS DECIMAL(14, 2)) END AS tip_sum,
        r.order_sum IS NOT NULL AS sum_sent,
        r.tip_sum IS NOT NULL AS tip_sent
    FROM delivery_records r
)
