-- Batches of 10,000 versions with ties, taken one after another.
-- uses: document_versions
WITH RECURSIVE batches AS (
    SELECT DISTINCT
        source,
        0 AS batch_number,
        NULL::TIMESTAMP AS from_ts,
        TIMESTAMP '2022-01-01' AS to_ts,
        0::BIGINT AS versions
    FROM document_versions
    UNION ALL
    SELECT source, batch_number + 1, to_ts, max(update_ts), count(*)
    FROM (
        SELECT source, batch_number, to_ts, update_ts
        FROM batches JOIN (SELECT DISTINCT * FROM document_versions) USING (source)
        WHERE update_ts > to_ts
        QUALIFY rank() OVER (PARTITION BY source ORDER BY update_ts) <= 10000
    )
    GROUP BY source, batch_number, to_ts
)
SELECT * FROM batches WHERE batch_number > 0
