-- Valid sensor lines as typed readings: three or more fields after dropping
-- trailing empties, an integral ts and a plain decimal temperature.
WITH f AS (
    SELECT seq, CASE WHEN strpos(line, ',') = 0 THEN [line]
                     ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fs
    FROM sensor_lines
)
SELECT seq, fs[1] AS id, TRY_CAST(fs[2] AS BIGINT) AS ts, TRY_CAST(fs[3] AS DOUBLE) AS temperature
FROM f
WHERE len(fs) >= 3
  AND regexp_full_match(fs[2], '[+-]?[0-9]+') AND TRY_CAST(fs[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(fs[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
