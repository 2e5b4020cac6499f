-- The last accepted message of sensor '1009' in broker order, as its search document.
WITH m AS (
    SELECT kafka_partition, kafka_offset, broker_ts, value FROM sensor_messages
    WHERE topic = 'sensor' AND json_valid(value) AND json_type(value) = 'OBJECT'
),
a AS (
    SELECT kafka_partition, kafka_offset, broker_ts,
           CASE WHEN json_type(value, '$.id') = 'VARCHAR' THEN json_extract_string(value, '$.id') END AS id,
           CASE WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.ts') AS BIGINT) END AS ts,
           CASE WHEN json_type(value, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.temperature') AS DOUBLE) END AS temperature
    FROM m
)
SELECT id AS doc_id, arg_max(temperature, {'b': broker_ts, 'p': kafka_partition, 'o': kafka_offset}) AS temperature
FROM a WHERE id = '1009' GROUP BY id
