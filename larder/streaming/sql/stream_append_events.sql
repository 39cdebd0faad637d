-- Each event once.
SELECT DISTINCT *, event_ts::DATE AS event_date FROM bonus_outbox
