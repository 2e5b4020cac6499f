-- Occurrences of each word, words split on single U+0020 spaces, empty pieces dropped.
SELECT word, count(*) AS cnt FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents)
WHERE word <> '' GROUP BY word
