-- Rows per sensor over the whole table, null ids ignored.
SELECT id, count(*) AS cnt FROM readings WHERE id IS NOT NULL GROUP BY id
