-- Each marketing event as a JSON object, null members left out.
SELECT seq, '{' || concat_ws(',',
    CASE WHEN user_id IS NOT NULL THEN '"user_id":' || user_id END,
    CASE WHEN behavior IS NOT NULL THEN '"behavior":' || to_json(behavior) END,
    CASE WHEN channel IS NOT NULL THEN '"channel":' || to_json(channel) END,
    CASE WHEN ts IS NOT NULL THEN '"ts":' || ts END) || '}' AS json
FROM marketing_events
