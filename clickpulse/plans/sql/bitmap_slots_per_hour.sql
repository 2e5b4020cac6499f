-- Distinct bitmap slots (polynomial hash of the user id text, modulo 2^29) per hour.
WITH rows AS (
    SELECT seq, user_id, behavior, ts * 1000 AS t,
           max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bound
    FROM user_behavior
),
counted AS (
    SELECT user_id, (t - (t % 3600000)) + 3600000 AS window_end, bound FROM rows
    WHERE t IS NOT NULL AND behavior = 'pv'
)
SELECT window_end,
       count(DISTINCT list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(unicode(c) AS BIGINT)),
                                  lambda acc, c: (acc * 3421 + c) % 536870912)) AS slots
FROM counted WHERE bound IS NULL OR window_end > bound GROUP BY window_end
