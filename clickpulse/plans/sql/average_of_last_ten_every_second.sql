-- At every second reading of a sensor, the mean of its last ten readings.
WITH r AS (
    SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n,
           avg(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temp
    FROM readings WHERE id IS NOT NULL AND temperature IS NOT NULL
)
SELECT id, seq, n, avg_temp FROM r WHERE n % 2 = 0
