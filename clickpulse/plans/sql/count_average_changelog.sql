-- Retract-and-add changelog of the running per-sensor count and mean temperature.
WITH s AS (
    SELECT seq, id,
           count(*) OVER w AS cnt, sum(temperature) OVER w AS s, count(temperature) OVER w AS n
    FROM readings WHERE id IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
p AS (SELECT *, lag(cnt) OVER (PARTITION BY id ORDER BY seq) AS p_cnt, lag(s) OVER (PARTITION BY id ORDER BY seq) AS p_s,
             lag(n) OVER (PARTITION BY id ORDER BY seq) AS p_n FROM s)
SELECT seq, true AS is_add, id, cnt, s / nullif(n, 0) AS avg_temp FROM p
UNION ALL
SELECT seq, false AS is_add, id, p_cnt, p_s / nullif(p_n, 0) FROM p WHERE p_cnt IS NOT NULL
