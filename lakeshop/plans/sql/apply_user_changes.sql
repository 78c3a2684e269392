-- The user table after applying the change feed in change_id order.
WITH ch AS (SELECT DISTINCT * FROM user_changes WHERE changed_at <= TIMESTAMPTZ '9999-12-31 00:00:00+00'),
base AS (SELECT * FROM shop_users WHERE created_at <= TIMESTAMPTZ '9999-12-31 00:00:00+00'),
last_change AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY change_id DESC) AS rn FROM ch) WHERE rn = 1
),
last_delete AS (SELECT user_id, max(change_id) FILTER (WHERE op = 'd') AS last_d FROM ch GROUP BY user_id),
inserted AS (
    SELECT c.user_id, arg_min(c.changed_at, c.change_id) AS inserted_at
    FROM ch c JOIN last_delete d ON d.user_id = c.user_id
    WHERE c.op <> 'd' AND (d.last_d IS NULL OR c.change_id > d.last_d)
    GROUP BY c.user_id
),
applied AS (
    SELECT coalesce(b.user_id, l.user_id) AS user_id,
           CASE WHEN l.user_id IS NULL THEN b.email ELSE l.email END AS email,
           CASE WHEN l.user_id IS NULL THEN b.phone_number ELSE l.phone_number END AS phone_number,
           CASE WHEN l.user_id IS NULL THEN b.name ELSE l.name END AS name,
           CASE WHEN l.user_id IS NULL THEN b.loyalty_id ELSE l.loyalty_id END AS loyalty_id,
           CASE WHEN l.user_id IS NULL THEN b.address ELSE l.address END AS address,
           CASE WHEN l.user_id IS NULL THEN b.created_at
                WHEN d.last_d IS NULL AND b.user_id IS NOT NULL THEN b.created_at
                ELSE i.inserted_at END AS created_at,
           CASE WHEN l.user_id IS NULL THEN b.last_updated_at ELSE l.changed_at END AS last_updated_at
    FROM base b
    FULL OUTER JOIN last_change l ON l.user_id = b.user_id
    LEFT JOIN last_delete d ON d.user_id = coalesce(b.user_id, l.user_id)
    LEFT JOIN inserted i ON i.user_id = coalesce(b.user_id, l.user_id)
    WHERE l.user_id IS NULL OR l.op <> 'd'
)
SELECT * FROM applied
