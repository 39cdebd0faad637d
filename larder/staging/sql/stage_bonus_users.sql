-- The loyalty accounts past the start cursor.
SELECT * FROM bonus_users WHERE id > -1
