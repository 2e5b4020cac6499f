-- Distinct users among the counted page views of each one-hour window.
WITH rows AS (
    SELECT seq, user_id, behavior, ts * 1000 AS t,
           max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bound
    FROM user_behavior
),
counted AS (
    SELECT seq, user_id, (t - (t % 3600000)) + 3600000 AS window_end, bound FROM rows
    WHERE t IS NOT NULL AND behavior = 'pv'
)
SELECT 'uv' AS label, window_end, count(DISTINCT user_id) AS visitors FROM counted
WHERE bound IS NULL OR window_end > bound GROUP BY window_end
