-- Distinct (sensor, ts + 10 ms) timers with the id's length.
SELECT DISTINCT id, ts + 10 AS fire_ts, CAST(length(id) AS INTEGER) AS id_length
FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL
