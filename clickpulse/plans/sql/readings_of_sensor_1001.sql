-- Readings whose id is exactly '1001'.
SELECT seq, id, ts, temperature FROM readings WHERE id = '1001'
