-- The latest record of each courier; ids and JSON spelling aren't stated here.
-- uses: courier_payloads
SELECT courier_id AS object_id, load_seq, date_trunc('second', fetched_at) AS update_ts
FROM courier_payloads
WHERE courier_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY load_seq DESC) = 1
