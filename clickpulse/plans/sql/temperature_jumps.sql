-- Readings that differ from the sensor's previous reading by more than 2 degrees.
WITH p AS (
    SELECT seq, id, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temperature
    FROM readings WHERE id IS NOT NULL AND temperature IS NOT NULL
)
SELECT seq, id, prev_temperature, temperature FROM p WHERE abs(temperature - prev_temperature) > 2.0
