WITH seen AS (
  SELECT customer_id, email, city, signup_date,
         last_updated_timestamp AT TIME ZONE 'UTC' AS last_updated_timestamp,
         first_name || ' ' || last_name AS full_name,
         regexp_replace(phone_number, '[^0-9]', '', 'g') AS cleaned_phone_number,
         CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_[0-9]+\.csv$', 1), '%Y%m%d') AS DATE) AS arrival_day
  FROM ride_customer_log
),
daily AS (
  SELECT * FROM seen
  QUALIFY row_number() OVER (PARTITION BY customer_id, arrival_day ORDER BY last_updated_timestamp DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, signup_date DESC NULLS LAST, full_name DESC NULLS LAST, cleaned_phone_number DESC NULLS LAST) = 1
),
keyed AS (
  SELECT *,
         first_value(last_updated_timestamp) OVER (PARTITION BY customer_id ORDER BY arrival_day) IS NULL AS stuck,
         row_number() OVER (PARTITION BY customer_id ORDER BY arrival_day) = 1 AS is_first,
         row_number() OVER (PARTITION BY customer_id ORDER BY last_updated_timestamp DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, signup_date DESC NULLS LAST, full_name DESC NULLS LAST, cleaned_phone_number DESC NULLS LAST) = 1 AS is_best
  FROM daily
  WHERE customer_id IS NOT NULL
),
runs AS (SELECT DISTINCT arrival_day FROM seen),
null_daily AS (SELECT * FROM daily WHERE customer_id IS NULL)
SELECT customer_id, email, city, signup_date, last_updated_timestamp, full_name, cleaned_phone_number,
       CAST(CASE WHEN stuck THEN arrival_day ELSE (SELECT max(arrival_day) FROM seen) END AS TIMESTAMP)
           AS process_timestamp
FROM keyed
WHERE CASE WHEN stuck THEN is_first ELSE is_best END
UNION ALL
SELECT n.customer_id, n.email, n.city, n.signup_date, n.last_updated_timestamp, n.full_name, n.cleaned_phone_number, CAST(r.arrival_day AS TIMESTAMP) AS process_timestamp
FROM runs r,
     LATERAL (SELECT * FROM null_daily n WHERE n.arrival_day <= r.arrival_day
              ORDER BY last_updated_timestamp DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, signup_date DESC NULLS LAST, full_name DESC NULLS LAST, cleaned_phone_number DESC NULLS LAST LIMIT 1) n
