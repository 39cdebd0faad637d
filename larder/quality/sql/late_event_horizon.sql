-- Events eight days or more behind the newest event inserted before them.
SELECT *, ((epoch_us(arrived_ts) - epoch_us(event_ts)) // 86400000000)::INTEGER AS days_late
FROM (
    SELECT DISTINCT id, event_type, event_ts, max(event_ts) OVER (ORDER BY id) AS arrived_ts
    FROM bonus_outbox
)
WHERE event_ts <= arrived_ts - INTERVAL 192 HOURS
