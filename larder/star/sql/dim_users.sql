-- The latest owner of each login.
SELECT login AS user_login, _id AS user_id, name AS user_name
FROM user_docs
WHERE name IS NOT NULL AND login IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY login ORDER BY update_ts DESC, load_seq DESC) = 1
