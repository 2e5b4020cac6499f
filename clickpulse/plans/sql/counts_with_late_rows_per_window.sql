-- Final count and late count per sensor and 5 s window; dropped rows excluded.
WITH r AS (
    SELECT seq, id, ts, ts - (ts % 5000) + 5000 AS window_end,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL
)
SELECT id, window_end, count(*) AS cnt, count(*) FILTER (WHERE window_end + 1000 <= m) AS late_cnt
FROM r WHERE m IS NULL OR window_end + 1500 > m GROUP BY id, window_end
