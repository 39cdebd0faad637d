-- Runs of rank events with the same rank.
-- uses: decode_bonus_events
WITH instants AS (
    SELECT user_id, event_ts, arg_max(rank_id, event_id) AS rank_id
    FROM decode_bonus_events
    WHERE valid AND event_type = 'user_rank'
    GROUP BY user_id, event_ts
),
promotions AS (
    SELECT * FROM instants
    QUALIFY rank_id IS DISTINCT FROM lag(rank_id) OVER (PARTITION BY user_id ORDER BY event_ts)
)
SELECT
    user_id,
    event_ts AS active_from,
    lead(event_ts, 1, TIMESTAMP '2099-12-31') OVER (
        PARTITION BY user_id ORDER BY event_ts
    ) AS active_to,
    rank_id,
    name AS rank_name,
    bonus_percent
FROM promotions LEFT JOIN bonus_ranks ON id = rank_id
