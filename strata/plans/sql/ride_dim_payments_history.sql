WITH changes AS (
  SELECT payment_id, trip_id, customer_id, payment_method, payment_status, amount, last_updated_timestamp AT TIME ZONE 'UTC' AS last_updated_timestamp, CASE WHEN payment_method = 'Card' AND payment_status = 'Success' THEN 'online-sucess' WHEN payment_method = 'Card' AND payment_status = 'Failed' THEN 'online-failed' WHEN payment_method = 'Card' AND payment_status = 'Pending' THEN 'online-pending' ELSE 'offline' END AS online_payment_status, CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_[0-9]+\.csv$', 1), '%Y%m%d') AS DATE) AS arrival_day
  FROM ride_payment_log
),
daily AS (
  SELECT * FROM changes
  WHERE payment_id IS NOT NULL AND last_updated_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id, arrival_day ORDER BY last_updated_timestamp DESC NULLS LAST, trip_id DESC NULLS LAST, customer_id DESC NULLS LAST, payment_method DESC NULLS LAST, payment_status DESC NULLS LAST, amount DESC NULLS LAST, online_payment_status DESC NULLS LAST) = 1
),
opened AS (
  SELECT *, max(last_updated_timestamp) OVER (PARTITION BY payment_id ORDER BY arrival_day
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_day
  FROM daily
)
SELECT payment_id, trip_id, customer_id, payment_method, payment_status, amount, last_updated_timestamp, online_payment_status, CAST(arrival_day AS TIMESTAMP) AS process_timestamp,
       md5(CAST(payment_id AS VARCHAR) || '|' || strftime(last_updated_timestamp, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       last_updated_timestamp AS scd_updated_at,
       last_updated_timestamp AS valid_from,
       coalesce(lead(last_updated_timestamp) OVER (PARTITION BY payment_id ORDER BY last_updated_timestamp),
                TIMESTAMP '9999-12-31 00:00:00') AS valid_to
FROM opened
WHERE before_day IS NULL OR last_updated_timestamp > before_day
