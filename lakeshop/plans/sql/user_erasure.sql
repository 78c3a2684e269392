-- Accounts targeted by an erase request, with personal values replaced by 'REDACTED'.
WITH req AS (SELECT * FROM erasure_requests WHERE lower(regexp_replace(request_type, '^\s+|\s+$', '', 'g')) = 'erase'),
targets AS (
    SELECT u.user_id FROM shop_users u JOIN req r ON r.user_id = u.user_id
    UNION
    SELECT u.user_id FROM shop_users u JOIN req r
      ON r.user_id IS NULL AND nullif(lower(regexp_replace(r.email, '^\s+|\s+$', '', 'g')), '') = nullif(lower(regexp_replace(u.email, '^\s+|\s+$', '', 'g')), '')
),
flagged AS (SELECT u.*, t.user_id IS NOT NULL AS erased FROM shop_users u LEFT JOIN targets t ON t.user_id = u.user_id)
SELECT user_id,
       CASE WHEN erased AND email IS NOT NULL THEN 'REDACTED' ELSE email END AS email,
       CASE WHEN erased AND phone_number IS NOT NULL THEN 'REDACTED' ELSE phone_number END AS phone_number,
       CASE WHEN erased AND name IS NOT NULL THEN 'REDACTED' ELSE name END AS name,
       CASE WHEN erased AND loyalty_id IS NOT NULL THEN 'REDACTED' ELSE loyalty_id END AS loyalty_id,
       CASE WHEN erased AND address IS NOT NULL THEN 'REDACTED' ELSE address END AS address,
       created_at, last_updated_at, erased
FROM flagged
