-- Users who clicked one channel's promotion more than five times in a UTC day, with the time of the sixth click.
WITH c AS (SELECT DISTINCT user_id, channel, ts, ts - ts % 86400000 AS day_start FROM marketing_events
           WHERE behavior = 'CLICK' AND channel IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, channel, day_start ORDER BY ts) AS place FROM c)
SELECT user_id, channel, day_start, count(*) AS clicks, min(ts) FILTER (place = 6) AS alert_ts
FROM n GROUP BY user_id, channel, day_start HAVING count(*) > 5
