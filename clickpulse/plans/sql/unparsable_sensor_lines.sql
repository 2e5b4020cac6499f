-- Raw sensor lines that are not valid id,ts,temperature readings.
WITH f AS (
    SELECT seq, line, CASE WHEN strpos(line, ',') = 0 THEN [line]
                     ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fs
    FROM sensor_lines
)
SELECT seq, line FROM f
WHERE NOT (len(fs) >= 3
  AND coalesce(regexp_full_match(fs[2], '[+-]?[0-9]+') AND TRY_CAST(fs[2] AS BIGINT) IS NOT NULL, false)
  AND coalesce(regexp_full_match(fs[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false))
