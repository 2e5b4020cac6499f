-- Mean of the non-null temperatures per sensor.
SELECT id, sum(temperature) / count(temperature) AS avg_temp FROM readings
WHERE id IS NOT NULL AND temperature IS NOT NULL GROUP BY id
