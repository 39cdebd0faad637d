-- Each source's cursor, or its default.
SELECT
    workflow_key,
    CASE WHEN by_id THEN coalesce(
        try_cast(regexp_extract(doc ->> '$.last_loaded_id', '^-?\d+$') AS BIGINT), -1
    ) END AS old_id,
    CASE WHEN NOT by_id THEN coalesce(
        try_cast(regexp_extract(
            doc ->> '$.last_loaded_ts', '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$'
        ) AS TIMESTAMP),
        TIMESTAMP '2022-01-01'
    ) END AS old_ts
FROM (
    VALUES
        ('bonus_ranks', true), ('bonus_users', true), ('bonus_outbox', true), ('user_docs', false),
        ('restaurant_docs', false), ('order_docs', false), ('delivery_records', false)
) AS workflows (workflow_key, by_id)
LEFT JOIN (
    SELECT workflow_key, if(json_valid(workflow_settings), workflow_settings, NULL) AS doc
    FROM workflow_cursors
) USING (workflow_key)
