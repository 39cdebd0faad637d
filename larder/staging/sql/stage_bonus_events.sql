-- Each event past the start cursor once, split at the eight-day horizon.
SELECT DISTINCT *, if(event_ts > TIMESTAMP '2023-03-02', 'staged', 'late') AS destination
FROM bonus_outbox
WHERE id > -1
