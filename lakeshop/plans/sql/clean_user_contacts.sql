-- User contacts cleaned so identifiers from different systems compare equal.
WITH d AS (SELECT *, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits FROM shop_users)
SELECT user_id,
       nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email,
       CASE WHEN digits <> '' THEN '+' || CASE WHEN starts_with(digits, '0') THEN '62' || substr(digits, 2) ELSE digits END END AS phone_number,
       nullif(regexp_replace(regexp_replace(name, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), '') AS name,
       nullif(upper(regexp_replace(loyalty_id, '^\s+|\s+$', '', 'g')), '') AS loyalty_id,
       nullif(regexp_replace(regexp_replace(address, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), '') AS address,
       created_at,
       last_updated_at
FROM d
