-- Reported balances that the movements since the previous report don't explain.
-- uses: decode_bonus_events, explode_payments
WITH ledger AS (
    SELECT user_id, event_ts, event_id, coalesce(rank_award, 0) AS movement, balance
    FROM decode_bonus_events
    WHERE valid
    UNION ALL
    SELECT user_id, event_ts, event_id, sum(bonus_grant - bonus_payment), NULL
    FROM explode_payments
    GROUP BY order_id, user_id, event_ts, event_id
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts, event_id) = 1
),
periods AS (
    SELECT *, sum(movement) OVER (PARTITION BY user_id, reports_to_come) AS moved
    FROM (
        SELECT
            *,
            count(balance) OVER (
                PARTITION BY user_id ORDER BY event_ts DESC, event_id DESC
            ) AS reports_to_come
        FROM ledger
    )
)
SELECT
    event_id,
    user_id,
    event_ts,
    balance AS reported_balance,
    (lag(balance, 1, 0) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) + moved)
        ::DECIMAL(20, 2) AS expected_balance,
    (balance - expected_balance)::DECIMAL(20, 2) AS difference
FROM periods
WHERE balance IS NOT NULL
QUALIFY difference <> 0
