-- high UNION ALL low UNION ALL all readings.
SELECT seq, id, ts, temperature FROM readings WHERE temperature > 37
UNION ALL SELECT seq, id, ts, temperature FROM readings WHERE NOT (temperature > 37) OR temperature IS NULL
UNION ALL SELECT seq, id, ts, temperature FROM readings
