-- Every attribute change of every user with old and new value.
WITH ch AS (SELECT DISTINCT * FROM user_changes),
steps AS (
    SELECT user_id, 0 AS step, NULL::BIGINT AS change_id, 'base' AS op, email, phone_number, name, loyalty_id, address, NULL::TIMESTAMPTZ AS changed_at
    FROM shop_users
    UNION ALL
    SELECT user_id, 1, change_id, op,
           CASE WHEN op <> 'd' THEN email END, CASE WHEN op <> 'd' THEN phone_number END, CASE WHEN op <> 'd' THEN name END,
           CASE WHEN op <> 'd' THEN loyalty_id END, CASE WHEN op <> 'd' THEN address END, changed_at
    FROM ch
),
prev AS (
    SELECT *,
           lag(email) OVER w AS p_email, lag(phone_number) OVER w AS p_phone, lag(name) OVER w AS p_name,
           lag(loyalty_id) OVER w AS p_loyalty, lag(address) OVER w AS p_address
    FROM steps WINDOW w AS (PARTITION BY user_id ORDER BY step, change_id)
),
pairs AS (
    SELECT change_id, user_id, 'email' AS attribute, p_email AS old_value, email AS new_value, changed_at FROM prev WHERE op IN ('c', 'u')
    UNION ALL SELECT change_id, user_id, 'phone_number', p_phone, phone_number, changed_at FROM prev WHERE op IN ('c', 'u')
    UNION ALL SELECT change_id, user_id, 'name', p_name, name, changed_at FROM prev WHERE op IN ('c', 'u')
    UNION ALL SELECT change_id, user_id, 'loyalty_id', p_loyalty, loyalty_id, changed_at FROM prev WHERE op IN ('c', 'u')
    UNION ALL SELECT change_id, user_id, 'address', p_address, address, changed_at FROM prev WHERE op IN ('c', 'u')
)
SELECT * FROM pairs WHERE old_value IS DISTINCT FROM new_value
