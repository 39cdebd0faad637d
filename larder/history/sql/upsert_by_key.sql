-- The last write per order, and what it did to the first load.
WITH writes AS (
    SELECT
        _id AS order_key,
        fetched_at > TIMESTAMP '2022-12-15 14:00:00' AS in_batch,
        struct_pack(
            order_date, final_status, restaurant_id := restaurant.id, user_id := order_user.id
        ) AS fields
    FROM order_docs
    QUALIFY row_number() OVER (PARTITION BY _id, in_batch ORDER BY load_seq DESC) = 1
)
SELECT
    order_key,
    unnest(coalesce(batch.fields, loaded.fields)),
    CASE
        WHEN loaded.in_batch IS NULL THEN 'inserted'
        WHEN batch.in_batch IS NULL THEN 'untouched'
        WHEN batch.fields IS NOT DISTINCT FROM loaded.fields THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM (SELECT * FROM writes WHERE NOT in_batch) loaded
FULL JOIN (SELECT * FROM writes WHERE in_batch) batch USING (order_key)
