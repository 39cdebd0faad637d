-- The sum of all closing balances per day.
-- uses: decode_bonus_events
WITH reports AS (
    SELECT
        balance,
        event_ts::DATE AS held_from,
        lead(event_ts::DATE, 1, DATE 'infinity') OVER (
            PARTITION BY user_id ORDER BY event_ts, event_id
        ) AS held_to
    FROM decode_bonus_events
    WHERE valid AND event_type = 'user_balance'
),
days AS (
    SELECT unnest(generate_series(min(held_from), max(held_from), INTERVAL 1 DAY))::DATE
        AS balance_date
    FROM reports
)
SELECT
    balance_date,
    sum(balance)::DECIMAL(20, 2) AS outstanding,
    count(*) FILTER (balance > 0) AS accounts_with_points,
    (sum(balance) - lag(sum(balance), 1, 0) OVER (ORDER BY balance_date))::DECIMAL(20, 2)
        AS net_change
FROM days JOIN reports ON held_from <= balance_date AND balance_date < held_to
GROUP BY balance_date
