-- Each non-null id split into its first two characters and the rest.
SELECT seq, id, substring(id, 1, 2) AS prefix, substring(id, 3) AS suffix FROM readings WHERE id IS NOT NULL
