-- The text message payload of every reading, nulls written as null.
SELECT seq, 'SensorReading{id=''' || coalesce(id, 'null') || ''', timestamp=' || coalesce(CAST(ts AS VARCHAR), 'null')
       || ', temperature=' || coalesce(CAST(temperature AS VARCHAR), 'null') || '}' AS value
FROM readings
