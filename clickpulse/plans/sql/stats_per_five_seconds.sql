-- Count and mean per sensor and 5 s window of whole-second event time; rows whose
-- window ended 5 s or more before the highest earlier time are dropped.
WITH r AS (
    SELECT seq, id, temperature, ts - (ts % 1000) AS t,
           max(ts - (ts % 1000)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL
),
w AS (SELECT *, t - (t % 5000) + 5000 AS window_end FROM r)
SELECT id, window_end, count(*) AS cnt, avg(temperature) AS avg_temp FROM w
WHERE m IS NULL OR window_end + 5000 > m GROUP BY id, window_end
