-- Valid finished order versions and the first parent each one lacks.
SELECT DISTINCT
    *,
    CASE
        WHEN restaurant.id NOT IN (SELECT _id FROM restaurant_docs WHERE name IS NOT NULL)
            THEN 'restaurant'
        WHEN order_user.id NOT IN (
            SELECT _id FROM user_docs WHERE name IS NOT NULL AND login IS NOT NULL
        ) THEN 'user'
    END AS missing_parent
FROM order_docs
WHERE final_status IN ('CLOSED', 'CANCELLED') AND year(order_date) BETWEEN 2022 AND 2499
    AND restaurant.id IS NOT NULL AND order_user.id IS NOT NULL
