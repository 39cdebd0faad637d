-- Each loyalty account's owner, state, spending and earned rank.
-- uses: standing_payment_lines, stream_bonus_balances
SELECT
    *,
    (
        SELECT id FROM bonus_ranks
        WHERE min_payment_threshold <= spent
        ORDER BY min_payment_threshold DESC, id DESC
        LIMIT 1
    ) AS earned_rank_id
FROM (
    SELECT
        account.id AS user_id,
        order_user_id,
        (
            SELECT last(name ORDER BY update_ts, load_seq) FROM user_docs
            WHERE _id = order_user_id AND name IS NOT NULL
        ) AS user_name,
        balance,
        rank_id,
        coalesce((
            SELECT sum(product_cost) FROM standing_payment_lines line
            WHERE line.user_id = account.id
        ), 0)::DECIMAL(20, 2) AS spent
    FROM bonus_users account LEFT JOIN stream_bonus_balances state ON state.user_id = account.id
)
