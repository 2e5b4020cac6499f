-- Rows and mean non-null temperature per sensor.
SELECT id, count(*) AS cnt, avg(temperature) AS avg_temp FROM readings WHERE id IS NOT NULL GROUP BY id
