-- Finished latest versions that arrived after the previous run.
WITH marked AS (
    SELECT
        *,
        coalesce(load_seq <= (
            SELECT max(load_seq) FROM order_docs WHERE fetched_at <= TIMESTAMP '2022-12-15 14:00:00'
        ), false) AS consumed
    FROM order_docs
)
SELECT
    _id AS order_key, load_seq, final_status, update_ts,
    bool_or(consumed) OVER (PARTITION BY _id) AS seen_before
FROM marked
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC, load_seq DESC) = 1
    AND NOT consumed AND final_status IN ('CLOSED', 'CANCELLED')
