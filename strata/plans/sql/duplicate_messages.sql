SELECT topic, md5(value) AS value_md5, count(*) AS copies,
       min(kafka_ts) AT TIME ZONE 'UTC' AS first_offset_ts
FROM food_messages
WHERE value IS NOT NULL
GROUP BY topic, value
HAVING count(*) > 1
