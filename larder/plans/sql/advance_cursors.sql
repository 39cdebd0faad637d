-- The rows past each cursor and the greatest position among them.
-- uses: saved_cursors, document_versions, project_deliveries
SELECT
    workflow_key,
    old_id,
    coalesce(max(id), old_id) AS new_id,
    old_ts,
    coalesce(max(ts), old_ts) AS new_ts,
    count(DISTINCT number) AS new_rows
FROM saved_cursors
LEFT JOIN (
    SELECT source, load_seq AS number, NULL::BIGINT AS id, update_ts AS ts FROM document_versions
    UNION ALL SELECT 'delivery_records', load_seq, NULL, delivery_ts FROM project_deliveries
    UNION ALL SELECT 'bonus_ranks', id, id, NULL FROM bonus_ranks
    UNION ALL SELECT 'bonus_users', id, id, NULL FROM bonus_users
    UNION ALL SELECT 'bonus_outbox', id, id, NULL FROM bonus_outbox
) ON source = workflow_key AND (id > old_id OR ts > old_ts)
GROUP BY workflow_key, old_id, old_ts
