-- Counted views per item and one-hour tumbling window.
WITH rows AS (
    SELECT seq, item_id, behavior, ts * 1000 AS t,
           max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bound
    FROM user_behavior
),
counted AS (
    SELECT item_id, (t - (t % 3600000)) + 3600000 AS window_end, bound FROM rows
    WHERE t IS NOT NULL AND behavior = 'pv'
)
SELECT item_id, window_end, count(*) AS cnt FROM counted
WHERE bound IS NULL OR window_end > bound GROUP BY item_id, window_end
