-- Candidate customer key: SHA-256 of the account's trimmed, lower-cased e-mail.
SELECT o.order_id,
       CASE WHEN nullif(lower(regexp_replace(u.email, '^\s+|\s+$', '', 'g')), '') IS NOT NULL
            THEN sha256(lower(regexp_replace(u.email, '^\s+|\s+$', '', 'g'))) END AS master_user_id_candidate
FROM shop_orders o LEFT JOIN shop_users u ON u.user_id = o.user_id
