-- Access-log lines that do not parse (under seven fields or no valid UTC time in field 3).
WITH parsed AS (
    SELECT seq, line, string_split(rtrim(line, ' '), ' ') AS f,
           CASE WHEN regexp_full_match(string_split(rtrim(line, ' '), ' ')[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN epoch_ms(try_strptime(string_split(rtrim(line, ' '), ' ')[4], '%d/%m/%Y:%H:%M:%S')) END AS ts
    FROM access_log
)
SELECT seq, line FROM parsed WHERE NOT (len(f) >= 7 AND ts IS NOT NULL)
