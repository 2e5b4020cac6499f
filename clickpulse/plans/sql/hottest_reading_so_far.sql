-- The hottest reading of the sensor so far in arrival order; the earliest arrival wins ties.
WITH r AS (SELECT * FROM readings WHERE id IS NOT NULL AND temperature IS NOT NULL),
b AS (
    SELECT seq, id, arg_max({'seq': seq, 'ts': ts, 'temperature': temperature}, {'t': temperature, 'ns': -seq})
               OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
    FROM r
)
SELECT seq, id, best.seq AS max_seq, best.ts AS max_ts, best.temperature AS max_temperature FROM b
