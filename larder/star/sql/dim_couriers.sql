-- Each courier under its first name.
-- uses: courier_payloads
SELECT courier_id, courier_name
FROM courier_payloads
WHERE courier_id IS NOT NULL AND courier_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY load_seq) = 1
