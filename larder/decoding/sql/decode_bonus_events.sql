-- Typed rank and balance events.
-- uses: outbox_objects
SELECT
    id AS event_id,
    event_type,
    event_ts,
    CASE WHEN user_text ~ '^-?\d+$' THEN try_cast(user_text AS BIGINT) END AS user_id,
    CASE WHEN is_rank AND rank_text ~ '^-?\d+$' THEN try_cast(rank_text AS BIGINT) END AS rank_id,
    CASE WHEN is_rank THEN doc ->> 'rank_name' END AS rank_name,
    CASE WHEN is_rank AND award_text ~ '^-?\d+(\.\d+)?$'
        THEN try_cast(award_text AS DECIMAL(14, 2)) END AS rank_award,
    CASE WHEN NOT is_rank AND balance_text ~ '^-?\d+(\.\d+)?$'
        THEN try_cast(balance_text AS DECIMAL(14, 2)) END AS balance,
    user_id IS NOT NULL AND (
        balance IS NOT NULL
        OR rank_id IS NOT NULL AND rank_name IS NOT NULL AND rank_award IS NOT NULL
    ) AS valid
FROM (
    SELECT
        *,
        event_type = 'user_rank' AS is_rank,
        doc ->> 'user_id' AS user_text,
        doc ->> 'rank_id' AS rank_text,
        doc ->> 'rank_award' AS award_text,
        doc ->> 'balance' AS balance_text
    FROM outbox_objects
    WHERE event_type IN ('user_rank', 'user_balance')
)
