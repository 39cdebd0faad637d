-- Runs of versions with the same name.
WITH instants AS (
    SELECT _id, name, update_ts
    FROM restaurant_docs
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id, update_ts ORDER BY load_seq DESC) = 1
),
renamings AS (
    SELECT * FROM instants
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY _id ORDER BY update_ts)
)
SELECT
    _id AS restaurant_id,
    (row_number() OVER runs)::INTEGER AS version,
    name AS restaurant_name,
    update_ts AS active_from,
    lead(update_ts, 1, TIMESTAMP '2099-12-31') OVER runs AS active_to,
    lead(update_ts) OVER runs IS NULL AS is_current
FROM renamings
WINDOW runs AS (PARTITION BY _id ORDER BY update_ts)
