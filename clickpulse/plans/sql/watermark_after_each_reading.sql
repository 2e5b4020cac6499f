-- Highest ts so far minus one second minus 1 ms, after every reading with a ts.
SELECT seq, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1001 AS watermark
FROM readings WHERE ts IS NOT NULL
