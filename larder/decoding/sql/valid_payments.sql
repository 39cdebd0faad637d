-- Payment events without a bad line.
-- uses: payment_heads, typed_payment_lines
SELECT * EXCLUDE (lines), len(lines)::INTEGER AS line_count
FROM payment_heads
WHERE event_id NOT IN (
    SELECT event_id
    FROM typed_payment_lines
    WHERE (
        product_id IS NOT NULL AND product_name IS NOT NULL AND price >= 0 AND quantity >= 0
        AND product_cost >= 0 AND bonus_payment >= 0 AND bonus_grant >= 0
    ) IS NOT TRUE
)
