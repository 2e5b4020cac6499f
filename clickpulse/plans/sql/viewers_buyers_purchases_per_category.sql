-- Distinct viewers, buyers and purchases per day and category, per day, and over the whole log.
WITH e AS (SELECT ts // 86400 AS day, category_id, behavior, user_id, item_id, ts FROM user_behavior
           WHERE ts > 0 AND behavior IN ('pv', 'buy')),
g AS (SELECT 'category' AS level, day, category_id, behavior, user_id, item_id, ts FROM e
      UNION ALL SELECT 'day', day, NULL, behavior, user_id, item_id, ts FROM e
      UNION ALL SELECT 'all', NULL, NULL, behavior, user_id, item_id, ts FROM e)
SELECT level, day, category_id, count(DISTINCT user_id) FILTER (behavior = 'pv') AS viewers,
       count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers,
       count(DISTINCT (user_id, item_id, ts)) FILTER (behavior = 'buy') AS purchases
FROM g GROUP BY level, day, category_id
