-- Readings whose 5 s window closed (end + 1.5 s at or below the highest earlier ts) on arrival.
WITH r AS (
    SELECT seq, id, ts, temperature, ts - (ts % 5000) + 5000 AS window_end,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
)
SELECT seq, id, ts, temperature FROM r WHERE window_end + 1500 <= m
