-- Mean temperature of each complete block of ten consecutive readings per sensor.
WITH r AS (
    SELECT seq, id, temperature, row_number() OVER (PARTITION BY id ORDER BY seq) AS n
    FROM readings WHERE id IS NOT NULL AND temperature IS NOT NULL
)
SELECT id, (n - 1) // 10 + 1 AS block, max(seq) AS last_seq, avg(temperature) AS avg_temp
FROM r GROUP BY id, (n - 1) // 10 + 1 HAVING count(*) = 10
