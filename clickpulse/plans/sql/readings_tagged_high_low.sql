-- Every reading tagged high (above 37) or low (the rest, null included).
SELECT seq, id, ts, temperature, CASE WHEN temperature > 37 THEN 'high' ELSE 'low' END AS tag FROM readings
