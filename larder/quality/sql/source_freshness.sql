-- Arrivals per source and day: repeats, lag, and versions behind a time cursor.
-- uses: document_versions
SELECT
    source,
    fetched_at::DATE AS fetch_date,
    count(DISTINCT load_seq) AS versions,
    count(*) - count(DISTINCT load_seq) AS repeats,
    floor(max(epoch_us(fetched_at) - epoch_us(update_ts)) * 0.000001)::BIGINT AS max_lag_seconds,
    count(DISTINCT load_seq) FILTER (update_ts <= cursor_ts) AS behind_cursor
FROM (
    SELECT
        *,
        max(update_ts) OVER (
            PARTITION BY source ORDER BY epoch_us(fetched_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS cursor_ts
    FROM document_versions
)
GROUP BY 1, 2
