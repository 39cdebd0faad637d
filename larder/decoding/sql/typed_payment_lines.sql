-- The lines of payment events, with unreadable values as nulls.
-- uses: payment_heads
SELECT
    event_id,
    position::INTEGER AS position,
    line ->> 'product_id' AS product_id,
    line ->> 'product_name' AS product_name,
    try_cast(regexp_extract(line ->> 'price', amount) AS DECIMAL(14, 2)) AS price,
    try_cast(regexp_extract(line ->> 'quantity', '^-?\d+$') AS INTEGER) AS quantity,
    try_cast(regexp_extract(line ->> 'product_cost', amount) AS DECIMAL(14, 2)) AS product_cost,
    try_cast(regexp_extract(line ->> 'bonus_payment', amount) AS DECIMAL(14, 2)) AS bonus_payment,
    try_cast(regexp_extract(line ->> 'bonus_grant', amount) AS DECIMAL(14, 2)) AS bonus_grant
FROM (
    SELECT
        event_id,
        unnest(lines) AS line,
        generate_subscripts(lines, 1) AS position,
        '^-?\d+(\.\d+)?$' AS amount
    FROM payment_heads
)
