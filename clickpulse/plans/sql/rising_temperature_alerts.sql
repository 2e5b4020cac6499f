-- One alert per run of rises lasting 10 s of event time without a fall.
WITH p AS (
    SELECT seq, id, ts, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev
    FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
),
f AS (SELECT *, temperature > prev AS rise, temperature < prev AS fall FROM p),
r AS (
    SELECT *, coalesce(sum(CASE WHEN fall THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
    FROM f
),
g AS (
    SELECT id, run, min(CASE WHEN rise THEN seq END) AS arm_seq, max(CASE WHEN fall THEN ts END) AS fall_ts
    FROM r GROUP BY id, run
)
SELECT g.id, g.arm_seq, r.ts + 10000 AS alert_ts FROM g JOIN r ON r.seq = g.arm_seq
WHERE g.fall_ts IS NULL OR g.fall_ts > r.ts + 10000
