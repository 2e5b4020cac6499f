-- Cart additions that no purchase of the same item by the same shopper follows within 86,400 seconds.
SELECT DISTINCT user_id, item_id, ts AS cart_ts FROM user_behavior c
WHERE behavior = 'cart' AND ts IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM user_behavior b
    WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts BETWEEN c.ts AND c.ts + 86400)
