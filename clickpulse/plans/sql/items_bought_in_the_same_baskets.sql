-- The five items that share most baskets (one shopper, one UTC day) with each item.
WITH b AS (SELECT DISTINCT user_id, ts // 86400 AS day, item_id FROM user_behavior WHERE behavior = 'buy' AND ts > 0),
p AS (SELECT a.item_id, c.item_id AS companion_id, count(*) AS together
      FROM b a JOIN b c ON a.user_id = c.user_id AND a.day = c.day AND a.item_id <> c.item_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY together DESC, companion_id) AS row_num FROM p)
SELECT item_id, row_num, companion_id, together FROM r WHERE row_num <= 5
