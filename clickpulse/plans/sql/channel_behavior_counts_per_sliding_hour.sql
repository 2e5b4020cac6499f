-- Events per (channel, behavior) in one-hour windows sliding by five seconds, UNINSTALL excluded.
WITH rows AS (
    SELECT seq, channel, behavior, ts,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM marketing_events
),
pairs AS (
    SELECT channel, behavior, (ts - (ts % 5000)) + k * 5000 AS window_end, m
    FROM rows, range(1, 721) AS r(k)
    WHERE behavior IS DISTINCT FROM 'UNINSTALL'
)
SELECT channel, behavior, window_end, count(*) AS cnt FROM pairs
WHERE m IS NULL OR window_end > m GROUP BY channel, behavior, window_end
