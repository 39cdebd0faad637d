-- Payment events whose own fields are readable, with their lines still as JSON.
-- uses: outbox_objects
SELECT *
FROM (
    SELECT
        id AS event_id,
        event_ts,
        try_cast(doc ->> 'user_id' AS BIGINT) AS user_id,
        doc ->> 'order_id' AS order_id,
        try_cast(doc ->> 'order_date' AS TIMESTAMP) AS order_date,
        json_extract(doc, '$.product_payments[*]') AS lines
    FROM outbox_objects
    WHERE event_type = 'bonus_transaction'
        AND (doc ->> 'user_id') ~ '^-?\d+$'
        AND (doc ->> 'order_date') ~ '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$'
        AND json_type(doc, '$.product_payments') = 'ARRAY'
)
WHERE user_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL
