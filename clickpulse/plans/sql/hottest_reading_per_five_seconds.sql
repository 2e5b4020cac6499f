-- Hottest counted reading per sensor and 5 s window (earliest arrival on ties).
WITH r AS (
    SELECT seq, id, ts, temperature, ts - (ts % 5000) + 5000 AS window_end,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
),
b AS (
    SELECT id, window_end, arg_max({'seq': seq, 'ts': ts, 'temperature': temperature}, {'t': temperature, 'ns': -seq}) AS best
    FROM r WHERE m IS NULL OR window_end + 1500 > m GROUP BY id, window_end
)
SELECT id, window_end, best.seq AS seq, best.ts AS ts, best.temperature AS temperature FROM b
