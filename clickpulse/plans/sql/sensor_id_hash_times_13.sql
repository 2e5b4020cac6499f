-- Java string hash of the id times 13, wrapped to a signed 32-bit integer.
WITH h AS (
    SELECT seq, id, ts,
           CASE WHEN id IS NULL THEN NULL WHEN id = '' THEN 0 ELSE
             (list_reduce(list_transform(string_split(id, ''), lambda c: CAST(unicode(c) AS BIGINT)),
                          lambda acc, u: (acc * 31 + u) % 4294967296) * 13) % 4294967296 END AS u
    FROM readings
)
SELECT seq, id, ts, CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS hash FROM h
