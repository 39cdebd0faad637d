-- Accounts grouped by chains of shared logins.
WITH RECURSIVE held AS (SELECT DISTINCT _id, login FROM user_docs),
reached (user_id, other) AS (
    SELECT _id, _id FROM held
    UNION
    SELECT user_id, b._id FROM reached JOIN held a ON a._id = other JOIN held b USING (login)
),
grouped AS (SELECT user_id, min(other) AS group_id FROM reached GROUP BY user_id)
SELECT user_id, group_id, accounts, logins
FROM grouped
JOIN (
    SELECT group_id, count(DISTINCT user_id) AS accounts, count(DISTINCT login) AS logins
    FROM grouped JOIN held ON _id = user_id
    GROUP BY group_id
) USING (group_id)
