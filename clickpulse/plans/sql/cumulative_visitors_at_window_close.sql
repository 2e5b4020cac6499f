-- Users seen since the start (any window), read at each window's last counted arrival.
WITH rows AS (
    SELECT seq, user_id, behavior, ts * 1000 AS t,
           max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bound
    FROM user_behavior
),
counted AS (
    SELECT seq, user_id, (t - (t % 3600000)) + 3600000 AS window_end FROM rows
    WHERE t IS NOT NULL AND behavior = 'pv' AND (bound IS NULL OR (t - (t % 3600000)) + 3600000 > bound)
),
last_seq AS (SELECT window_end, max(seq) AS s FROM counted GROUP BY window_end),
first_seen AS (SELECT user_id, min(seq) AS f FROM counted GROUP BY user_id)
SELECT l.window_end, (SELECT count(*) FROM first_seen WHERE f <= l.s) AS visitors FROM last_seq l
