-- Payment events before, at and behind the first that lacks a parent.
-- uses: payment_candidates
SELECT
    event_id,
    order_key,
    line_count,
    CASE
        WHEN count(missing_parent) OVER so_far = 0 THEN 'loaded'
        WHEN count(missing_parent) OVER so_far = 1 AND missing_parent IS NOT NULL THEN 'blocking'
        ELSE 'waiting'
    END AS state,
    missing_parent
FROM payment_candidates
WINDOW so_far AS (ORDER BY event_id)
