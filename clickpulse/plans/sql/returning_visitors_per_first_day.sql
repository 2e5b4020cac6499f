-- Visitors by the day of their first page view and the number of days until a later one.
WITH v AS (SELECT DISTINCT user_id, ts // 86400 AS day FROM user_behavior WHERE behavior = 'pv' AND ts > 0),
f AS (SELECT user_id, min(day) AS first_day FROM v GROUP BY user_id)
SELECT first_day, day - first_day AS days_later, count(*) AS visitors FROM v JOIN f USING (user_id) GROUP BY ALL
