-- Views per item in one-hour windows sliding by five minutes; a (row, window)
-- pair counts when window_end exceeds the highest earlier event time.
WITH rows AS (
    SELECT seq, item_id, behavior, ts * 1000 AS t,
           max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bound
    FROM user_behavior
),
pairs AS (
    SELECT item_id, (t - (t % 300000)) + k * 300000 AS window_end, bound
    FROM rows, range(1, 13) AS r(k)
    WHERE t IS NOT NULL AND behavior = 'pv'
)
SELECT item_id, window_end, count(*) AS cnt
FROM pairs
WHERE bound IS NULL OR window_end > bound
GROUP BY item_id, window_end
