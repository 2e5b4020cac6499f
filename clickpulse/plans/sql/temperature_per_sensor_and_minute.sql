-- The latest reading of each sensor at every minute mark less than ten minutes after it.
WITH r AS (SELECT id, ts, seq, temperature FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL),
m AS (SELECT *, unnest(range((ts + 59999) // 60000 * 60000, ts + 600000, 60000)) AS minute_ts FROM r)
SELECT id, minute_ts, temperature, ts AS reading_ts FROM m
QUALIFY row_number() OVER (PARTITION BY id, minute_ts ORDER BY ts DESC, seq DESC) = 1
