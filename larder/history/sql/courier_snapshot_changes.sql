-- Every courier at every listing, compared with the listing before.
-- uses: courier_payloads
WITH listed AS (
    SELECT courier_id, fetched_at, arg_max(courier_name, load_seq) AS new_name
    FROM courier_payloads
    WHERE courier_id IS NOT NULL AND courier_name IS NOT NULL
    GROUP BY courier_id, fetched_at
),
grid AS (
    SELECT courier_id, unnest((SELECT list(DISTINCT fetched_at) FROM courier_records)) AS fetched_at
    FROM (SELECT DISTINCT courier_id FROM listed)
)
SELECT
    courier_id,
    fetched_at,
    CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed' ELSE 'renamed' END
        AS change,
    old_name,
    new_name
FROM (
    SELECT *, lag(new_name) OVER (PARTITION BY courier_id ORDER BY fetched_at) AS old_name
    FROM grid LEFT JOIN listed USING (courier_id, fetched_at)
)
WHERE old_name IS DISTINCT FROM new_name
