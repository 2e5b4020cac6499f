-- Page requests of each client address, cut where more than 30 minutes pass without one.
WITH parsed AS (
    SELECT seq, string_split(rtrim(line, ' '), ' ') AS f,
           CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN epoch_ms(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) END AS ts
    FROM access_log
),
pages AS (
    SELECT seq, f[1] AS ip, ts, f[7] AS url, ts - lag(ts) OVER (PARTITION BY f[1] ORDER BY ts, seq) AS pause
    FROM parsed WHERE len(f) >= 7 AND ts IS NOT NULL AND f[6] = 'GET'
      AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
),
visits AS (SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800000) OVER (PARTITION BY ip ORDER BY ts, seq) AS visit FROM pages)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS pages,
       arg_min(url, (ts, seq)) AS entry_url, arg_max(url, (ts, seq)) AS exit_url
FROM visits GROUP BY ip, visit
