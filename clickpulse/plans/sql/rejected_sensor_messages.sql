-- Messages of topic 'sensor' whose value is not one JSON object.
SELECT kafka_partition, kafka_offset, value FROM sensor_messages
WHERE topic = 'sensor'
  AND NOT CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
