-- Temperature of each sensor's latest arrival that has a temperature.
SELECT id, arg_max(temperature, seq) AS temperature FROM readings
WHERE id IS NOT NULL AND temperature IS NOT NULL GROUP BY id
