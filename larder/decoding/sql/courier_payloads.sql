-- Each courier record once, with the id and name in its payload.
SELECT DISTINCT
    load_seq,
    fetched_at,
    payload,
    CASE WHEN json_valid(payload) THEN payload ->> '$._id' END AS courier_id,
    CASE WHEN json_valid(payload) THEN payload ->> '$.name' END AS courier_name
FROM courier_records
