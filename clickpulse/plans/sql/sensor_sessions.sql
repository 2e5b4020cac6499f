-- Per-sensor sessions split by gaps of more than one minute between readings.
WITH r AS (
    SELECT seq, id, ts, temperature, ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS gap
    FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL
),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 60000 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM r)
SELECT id, min(ts) AS session_start, max(ts) + 60000 AS session_end, count(*) AS cnt, avg(temperature) AS avg_temp
FROM s GROUP BY id, sid
