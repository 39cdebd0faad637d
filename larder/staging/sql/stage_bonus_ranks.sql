-- The ranks past the start cursor that have no negative terms.
SELECT * FROM bonus_ranks WHERE id > -1 AND bonus_percent >= 0 AND min_payment_threshold >= 0
