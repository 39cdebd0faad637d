-- Order versions before, at and behind the first that lacks a parent.
-- uses: order_candidates
SELECT
    load_seq,
    _id AS order_key,
    CASE
        WHEN count(missing_parent) OVER so_far = 0 THEN 'loaded'
        WHEN count(missing_parent) OVER so_far = 1 AND missing_parent IS NOT NULL THEN 'blocking'
        ELSE 'waiting'
    END AS state,
    missing_parent
FROM order_candidates
WINDOW so_far AS (ORDER BY load_seq)
