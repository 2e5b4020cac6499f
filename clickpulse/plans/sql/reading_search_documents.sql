-- Every reading as a JSON document, null members left out.
SELECT seq, '{' || concat_ws(',',
    CASE WHEN id IS NOT NULL THEN '"id":' || to_json(id) END,
    CASE WHEN ts IS NOT NULL THEN '"ts":' || ts END,
    CASE WHEN temperature IS NOT NULL THEN '"temperature":' || CAST(temperature AS VARCHAR) END) || '}' AS doc
FROM readings
