-- The fields and value types of each event type.
-- uses: outbox_objects
WITH top AS (
    SELECT id, event_type, event_ts, entry.key AS field, entry.value AS value
    FROM (SELECT *, unnest(map_entries(doc::MAP(VARCHAR, JSON))) AS entry FROM outbox_objects)
),
items AS (
    SELECT * REPLACE (unnest(json_extract(value, '$[*]')) AS value)
    FROM top
    WHERE json_type(value) = 'ARRAY'
),
nested AS (
    SELECT id, event_type, event_ts, field || '.' || entry.key AS field, entry.value AS value
    FROM (
        SELECT *, unnest(map_entries(value::MAP(VARCHAR, JSON))) AS entry
        FROM items
        WHERE json_type(value) = 'OBJECT'
    )
)
SELECT
    event_type,
    field,
    CASE
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(coalesce(json_type(value), 'null'))
    END AS json_type,
    count(DISTINCT id) AS event_count,
    min(event_ts) AS first_ts,
    max(event_ts) AS last_ts
FROM (SELECT * FROM top UNION ALL SELECT * FROM nested)
GROUP BY 1, 2, 3
