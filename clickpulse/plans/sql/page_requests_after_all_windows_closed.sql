-- Page requests whose last window (ending at the minute floor + 30 min) had closed on arrival.
WITH parsed AS (
    SELECT seq, line, string_split(rtrim(line, ' '), ' ') AS f,
           CASE WHEN regexp_full_match(string_split(rtrim(line, ' '), ' ')[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN epoch_ms(try_strptime(string_split(rtrim(line, ' '), ' ')[4], '%d/%m/%Y:%H:%M:%S')) END AS ts
    FROM access_log
),
valid AS (
    SELECT seq, f[1] AS ip, f[2] AS user_id, ts, f[6] AS method, f[7] AS url,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM parsed WHERE len(f) >= 7 AND ts IS NOT NULL
),
pages AS (
    SELECT * FROM valid
    WHERE method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
)
SELECT seq, ip, user_id, ts, method, url FROM pages
WHERE m IS NOT NULL AND (ts - (ts % 60000)) + 1800000 + 61000 <= m
