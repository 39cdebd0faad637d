-- Lines whose granted points don't follow the account's rank.
-- uses: standing_payment_lines, user_rank_history
SELECT
    order_id, product_id, line.user_id, rank_id, product_cost, bonus_grant,
    round(product_cost * bonus_percent * 0.01, 2)::DECIMAL(20, 2) AS expected_grant
FROM standing_payment_lines line
LEFT JOIN user_rank_history ranks
    ON ranks.user_id = line.user_id AND active_from <= order_date AND order_date < active_to
WHERE expected_grant IS DISTINCT FROM bonus_grant
