-- Users per channel who reached each promotion stage in order, each at or after the one before.
WITH e AS (SELECT user_id, channel, behavior, ts FROM marketing_events WHERE channel IS NOT NULL),
c AS (SELECT user_id, channel, min(ts) AS t FROM e WHERE behavior = 'CLICK' GROUP BY ALL),
d AS (SELECT c.user_id, c.channel, min(e.ts) AS t FROM c JOIN e USING (user_id, channel) WHERE behavior = 'DOWNLOAD' AND e.ts >= c.t GROUP BY ALL),
i AS (SELECT d.user_id, d.channel, min(e.ts) AS t FROM d JOIN e USING (user_id, channel) WHERE behavior = 'INSTALL' AND e.ts >= d.t GROUP BY ALL),
u AS (SELECT i.user_id, i.channel, min(e.ts) AS t FROM i JOIN e USING (user_id, channel) WHERE behavior = 'UNINSTALL' AND e.ts >= i.t GROUP BY ALL)
SELECT c.channel, count(*) AS clicked, count(d.t) AS downloaded, count(i.t) AS installed, count(u.t) AS uninstalled
FROM c LEFT JOIN d USING (user_id, channel) LEFT JOIN i USING (user_id, channel) LEFT JOIN u USING (user_id, channel)
GROUP BY c.channel
