-- Valid access-log lines (seven or more space-separated fields, a real UTC time in field 3) as typed rows.
WITH parsed AS (
    SELECT seq, line, string_split(rtrim(line, ' '), ' ') AS f,
           CASE WHEN regexp_full_match(string_split(rtrim(line, ' '), ' ')[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN epoch_ms(try_strptime(string_split(rtrim(line, ' '), ' ')[4], '%d/%m/%Y:%H:%M:%S')) END AS ts
    FROM access_log
)
SELECT seq, f[1] AS ip, f[2] AS user_id, ts, f[6] AS method, f[7] AS url
FROM parsed WHERE len(f) >= 7 AND ts IS NOT NULL
