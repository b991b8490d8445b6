SELECT topic, kafka_partition, kafka_offset, kafka_ts AT TIME ZONE 'UTC' AS kafka_ts,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
            ELSE 'not_json' END AS reason
FROM food_messages
WHERE value IS NULL
   OR try(decode(value)) IS NULL
   OR NOT (json_valid(try(decode(value))) AND try(json_type(try(decode(value)))) = 'OBJECT')
