-- Comma-separated fields of each sensor line, trailing empty fields removed
-- (a line without a comma is one field, even when empty).
WITH f AS (
    SELECT seq, CASE WHEN strpos(line, ',') = 0 THEN [line]
                     WHEN regexp_replace(line, ',+$', '') = '' THEN CAST([] AS VARCHAR[])
                     ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fs
    FROM sensor_lines
)
SELECT seq, CAST(generate_subscripts(fs, 1) - 1 AS INTEGER) AS pos, unnest(fs) AS field FROM f
