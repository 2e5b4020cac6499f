-- Distinct visitors of the current hour after every counted page view.
WITH rows AS (
    SELECT seq, user_id, behavior, ts * 1000 AS t,
           max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bound
    FROM user_behavior
),
counted AS (
    SELECT seq, user_id, (t - (t % 3600000)) + 3600000 AS window_end FROM rows
    WHERE t IS NOT NULL AND behavior = 'pv' AND (bound IS NULL OR (t - (t % 3600000)) + 3600000 > bound)
),
marked AS (
    SELECT seq, window_end,
           CASE WHEN row_number() OVER (PARTITION BY window_end, user_id ORDER BY seq) = 1 THEN 1 ELSE 0 END AS new_user
    FROM counted
)
SELECT seq, window_end, sum(new_user) OVER (PARTITION BY window_end ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visitors
FROM marked
