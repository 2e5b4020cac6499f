-- Three most requested pages per 30-minute window sliding by one minute.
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
),
pairs AS (
    SELECT url, (ts - (ts % 60000)) + k * 60000 AS window_end, m FROM pages, range(1, 31) AS r(k)
),
counts AS (
    SELECT url, window_end, count(*) AS cnt FROM pairs
    WHERE m IS NULL OR window_end + 61000 > m GROUP BY url, window_end
)
SELECT url, window_end, cnt, row_num FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS INTEGER) AS row_num FROM counts
) WHERE row_num <= 3
