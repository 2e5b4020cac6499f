-- Highest temperature so far per sensor, with the current reading's ts.
SELECT seq, id, ts, max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM readings WHERE id IS NOT NULL AND temperature IS NOT NULL
