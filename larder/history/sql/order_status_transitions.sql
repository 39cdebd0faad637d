-- Moves between statuses per month, with their durations.
WITH entered AS (
    SELECT _id, final_status, update_ts, load_seq
    FROM (SELECT DISTINCT * FROM order_docs WHERE final_status IS NOT NULL)
    QUALIFY final_status IS DISTINCT FROM
        lag(final_status) OVER (PARTITION BY _id ORDER BY update_ts, load_seq)
),
moves AS (
    SELECT
        date_trunc('month', update_ts)::DATE AS transition_month,
        lag(final_status) OVER life AS from_status,
        final_status AS to_status,
        (epoch_us(update_ts) - epoch_us(lag(update_ts) OVER life)) // 1000000 AS seconds
    FROM entered
    WINDOW life AS (PARTITION BY _id ORDER BY update_ts, load_seq)
)
SELECT
    transition_month, from_status, to_status,
    count(*) AS transitions, sum(seconds)::BIGINT AS total_seconds, max(seconds) AS max_seconds
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
