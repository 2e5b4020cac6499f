-- Running number of readings per sensor in arrival order.
SELECT seq, id, count(*) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_cnt
FROM readings WHERE id IS NOT NULL
