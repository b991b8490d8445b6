WITH changes AS (
  SELECT customer_id, email, city, signup_date, last_updated_timestamp AT TIME ZONE 'UTC' AS last_updated_timestamp, first_name || ' ' || last_name AS full_name, regexp_replace(phone_number, '[^0-9]', '', 'g') AS cleaned_phone_number, CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_[0-9]+\.csv$', 1), '%Y%m%d') AS DATE) AS arrival_day
  FROM ride_customer_log
),
daily AS (
  SELECT * FROM changes
  WHERE customer_id IS NOT NULL AND last_updated_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, arrival_day ORDER BY last_updated_timestamp DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, signup_date DESC NULLS LAST, full_name DESC NULLS LAST, cleaned_phone_number DESC NULLS LAST) = 1
),
opened AS (
  SELECT *, max(last_updated_timestamp) OVER (PARTITION BY customer_id ORDER BY arrival_day
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_day
  FROM daily
)
SELECT customer_id, email, city, signup_date, last_updated_timestamp, full_name, cleaned_phone_number, CAST(arrival_day AS TIMESTAMP) AS process_timestamp,
       md5(CAST(customer_id AS VARCHAR) || '|' || strftime(last_updated_timestamp, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       last_updated_timestamp AS scd_updated_at,
       last_updated_timestamp AS valid_from,
       coalesce(lead(last_updated_timestamp) OVER (PARTITION BY customer_id ORDER BY last_updated_timestamp),
                TIMESTAMP '9999-12-31 00:00:00') AS valid_to
FROM opened
WHERE before_day IS NULL OR last_updated_timestamp > before_day
