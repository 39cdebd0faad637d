-- Each account's last balance and rank, and its peak balance.
-- uses: decode_bonus_events
SELECT
    user_id,
    last(balance ORDER BY event_ts, event_id) FILTER (event_type = 'user_balance') AS balance,
    max(event_ts) FILTER (event_type = 'user_balance') AS balance_ts,
    last(rank_id ORDER BY event_ts, event_id) FILTER (event_type = 'user_rank') AS rank_id,
    max(event_ts) FILTER (event_type = 'user_rank') AS rank_ts,
    max(balance) AS peak_balance
FROM decode_bonus_events
WHERE valid
GROUP BY user_id
