-- The staged restaurants whose update, cut to the second, is past the cursor.
-- uses: stage_order_system, saved_cursors
SELECT DISTINCT
    _id AS restaurant_id, name AS restaurant_name, date_trunc('second', d.update_ts) AS update_ts
FROM restaurant_docs d
WHERE load_seq IN (SELECT load_seq FROM stage_order_system WHERE collection = 'restaurants')
    AND date_trunc('second', d.update_ts)
        > (SELECT old_ts FROM saved_cursors WHERE workflow_key = 'restaurant_docs')
