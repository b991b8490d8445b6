WITH m AS (
  SELECT topic, value, try(decode(value)) AS text
  FROM food_messages
),
r AS (
  SELECT topic, value, text,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN text IS NULL THEN 'invalid_utf8'
              WHEN NOT (json_valid(text) AND try(json_type(text)) = 'OBJECT') THEN 'not_json'
         END AS reason,
         CASE WHEN topic = 'restaurant-updates' THEN '$.restaurant_id' ELSE '$.order_id' END AS id_path
  FROM m
),
p AS (
  SELECT topic, value, reason,
         CASE WHEN reason IS NULL THEN try(json_type(text, id_path)) = 'VARCHAR' END AS has_id,
         CASE WHEN reason IS NULL AND try(json_type(text, '$.timestamp')) = 'VARCHAR'
              THEN try(json_extract_string(text, '$.timestamp')) END AS time_text
  FROM r
),
dups AS (
  SELECT topic, sum(n - 1) AS redelivered
  FROM (SELECT topic, value, count(*) AS n FROM food_messages WHERE value IS NOT NULL
        GROUP BY topic, value)
  GROUP BY topic
)
SELECT p.topic,
       count(*) AS messages,
       count(*) FILTER (WHERE reason = 'null_value') AS null_values,
       count(*) FILTER (WHERE reason IN ('invalid_utf8', 'not_json')) AS not_json,
       CAST(coalesce(any_value(d.redelivered), 0) AS BIGINT) AS redelivered,
       count(*) FILTER (WHERE reason IS NULL AND NOT has_id) AS missing_id,
       count(*) FILTER (WHERE reason IS NULL AND (time_text IS NULL
           OR NOT regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
           OR try_cast(replace(time_text, 'T', ' ') AS TIMESTAMP) IS NULL)) AS bad_time
FROM p LEFT JOIN dups d USING (topic)
GROUP BY p.topic
