-- Every purchase with the buyer's latest promotion event at or before it.
WITH purchases AS (SELECT seq, user_id, item_id, ts * 1000 AS t FROM user_behavior WHERE behavior = 'buy' AND ts IS NOT NULL),
contacts AS (SELECT seq, user_id, channel, ts FROM marketing_events
             WHERE channel IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL')
SELECT p.seq, p.user_id, p.item_id, c.channel, c.ts AS contact_ts
FROM purchases p LEFT JOIN contacts c ON c.user_id = p.user_id AND c.ts <= p.t
QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY c.ts DESC NULLS LAST, c.seq DESC) = 1
