-- The two highest temperatures per sensor as ranked rows, duplicates counted.
SELECT id, rank, temperature FROM (
    SELECT id, temperature,
           CAST(row_number() OVER (PARTITION BY id ORDER BY temperature DESC, seq) AS INTEGER) AS rank
    FROM readings WHERE id IS NOT NULL AND temperature IS NOT NULL
) WHERE rank <= 2
