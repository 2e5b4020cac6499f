-- on_time / late / dropped for 5 s windows with 1 s delay and 500 ms lateness.
WITH r AS (
    SELECT seq, id, ts, ts - (ts % 5000) + 5000 AS e,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM readings WHERE ts IS NOT NULL
)
SELECT seq, id, ts, CASE WHEN e + 1500 <= m THEN 'dropped' WHEN e + 1000 <= m THEN 'late' ELSE 'on_time' END AS tag FROM r
