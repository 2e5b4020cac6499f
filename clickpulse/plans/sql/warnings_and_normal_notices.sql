-- High readings as warnings with their temperature, the others as normal notices.
SELECT seq, id, CASE WHEN temperature > 37 THEN temperature END AS temperature,
       CASE WHEN temperature > 37 THEN 'high temperature warning!' ELSE 'normal' END AS message
FROM readings
