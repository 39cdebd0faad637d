-- The entries of every menu version.
SELECT
    _id AS restaurant_id,
    load_seq,
    update_ts,
    position::INTEGER AS position,
    entry._id AS product_id,
    entry.name AS product_name,
    entry.price AS price
FROM (
    SELECT _id, load_seq, update_ts, unnest(menu) AS entry, generate_subscripts(menu, 1) AS position
    FROM (SELECT DISTINCT * FROM restaurant_docs)
)
