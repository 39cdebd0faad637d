-- Each outbox event once, with its payload as doc if that is a JSON object.
SELECT
    *,
    CASE WHEN json_valid(event_value) AND regexp_matches(event_value, '^\s*\{')
        THEN event_value::JSON END AS doc
FROM (SELECT DISTINCT * FROM bonus_outbox)
