-- The 10,000 oldest versions past each cursor, with ties.
-- uses: saved_cursors, document_versions
SELECT source, load_seq, _id AS object_id, update_ts
FROM (SELECT DISTINCT * FROM document_versions)
JOIN saved_cursors ON source = workflow_key AND update_ts > old_ts
QUALIFY rank() OVER (PARTITION BY source ORDER BY update_ts) <= 10000
