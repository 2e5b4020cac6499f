-- Readings strictly hotter than 37 degrees.
SELECT seq, id, ts, temperature FROM readings WHERE temperature > 37
