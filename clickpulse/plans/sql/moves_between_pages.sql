-- Moves from one page to the next of the same client address within 30 minutes, and their share of the page's requests.
WITH parsed AS (
    SELECT seq, string_split(rtrim(line, ' '), ' ') AS f,
           CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN epoch_ms(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) END AS ts
    FROM access_log
),
pages AS (
    SELECT f[7] AS url, lead(f[7]) OVER w AS next_url, lead(ts) OVER w - ts AS pause
    FROM parsed WHERE len(f) >= 7 AND ts IS NOT NULL AND f[6] = 'GET'
      AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
    WINDOW w AS (PARTITION BY f[1] ORDER BY ts, seq)
),
requests AS (SELECT url, count(*) AS n FROM pages GROUP BY url)
SELECT url AS from_url, next_url AS to_url, count(*) AS moves, count(*) / any_value(n) AS share
FROM pages JOIN requests USING (url) WHERE pause <= 1800000 GROUP BY url, next_url
