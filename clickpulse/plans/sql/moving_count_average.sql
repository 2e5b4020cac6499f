-- Count and mean over each reading and the two before it in event time (whole seconds),
-- after dropping rows below the watermark of earlier rows (highest time minus 5 s).
WITH k AS (
    SELECT seq, id, ts - (ts % 1000) AS t, temperature,
           max(ts - (ts % 1000)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL
),
kept AS (SELECT * FROM k WHERE m IS NULL OR t >= m - 5000)
SELECT seq, id, t, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temp FROM kept
WINDOW w AS (PARTITION BY id ORDER BY t, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
