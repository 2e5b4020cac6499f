-- Stored sensor temperatures after upserting each sensor's latest reading.
WITH latest AS (
    SELECT id, arg_max(temperature, seq) AS temperature FROM readings
    WHERE id IS NOT NULL AND temperature IS NOT NULL GROUP BY id
)
SELECT coalesce(t.sensor_id, n.id) AS sensor_id, CASE WHEN n.id IS NOT NULL THEN n.temperature ELSE t.temperature END AS temperature
FROM sensor_temperature t FULL OUTER JOIN latest n ON t.sensor_id = n.id
