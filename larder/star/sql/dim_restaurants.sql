-- Each restaurant under its first name, until its first update.
SELECT
    _id AS restaurant_id,
    name AS restaurant_name,
    date_trunc('second', update_ts) AS active_from,
    coalesce((
        SELECT arg_min(date_trunc('second', later.update_ts), later.load_seq)
        FROM restaurant_docs later
        WHERE later._id = opening._id AND later.name IS NOT NULL
            AND date_trunc('second', later.update_ts) > date_trunc('second', opening.update_ts)
    ), TIMESTAMP '2099-12-31') AS active_to
FROM restaurant_docs opening
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY load_seq) = 1
