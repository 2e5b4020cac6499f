-- Printable ranking text of the five hottest items per sliding hour.
WITH rows AS (
    SELECT seq, item_id, behavior, ts * 1000 AS t,
           max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bound
    FROM user_behavior
),
pairs AS (
    SELECT item_id, (t - (t % 300000)) + k * 300000 AS window_end, bound
    FROM rows, range(1, 13) AS r(k)
    WHERE t IS NOT NULL AND behavior = 'pv'
),
counts AS (
    SELECT item_id, window_end, count(*) AS cnt FROM pairs
    WHERE bound IS NULL OR window_end > bound GROUP BY item_id, window_end
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num FROM counts
)
SELECT window_end,
       'window end: ' || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || chr(10)
       || string_agg('NO ' || row_num || ': item_id = ' || item_id || ' count = ' || cnt || chr(10), '' ORDER BY row_num)
       AS report
FROM ranked WHERE row_num <= 5
GROUP BY window_end
