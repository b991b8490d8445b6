WITH trips AS (
WITH marks AS (
  SELECT arrival_day,
         coalesce(max(day_max) OVER (ORDER BY arrival_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  TIMESTAMP '1900-01-01 00:00:00') AS mark,
         row_number() OVER (ORDER BY arrival_day) = 1 AS first_day
  FROM (SELECT CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_[0-9]+\.csv$', 1), '%Y%m%d') AS DATE) AS arrival_day, max(last_updated_timestamp AT TIME ZONE 'UTC') AS day_max
        FROM ride_trip_log GROUP BY 1)
),
logged AS (
  SELECT trip_id, driver_id, customer_id, vehicle_id, trip_start_time AT TIME ZONE 'UTC' AS trip_start_time, trip_end_time AT TIME ZONE 'UTC' AS trip_end_time, start_location, end_location, distance_km, fare_amount, payment_method, trip_status, last_updated_timestamp AT TIME ZONE 'UTC' AS last_updated_timestamp, CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_[0-9]+\.csv$', 1), '%Y%m%d') AS DATE) AS arrival_day
  FROM ride_trip_log
),
changes AS (
  SELECT l.* FROM logged l JOIN marks m USING (arrival_day)
  WHERE m.first_day OR l.last_updated_timestamp > m.mark
)
SELECT trip_id, driver_id, customer_id, vehicle_id, trip_start_time, trip_end_time, start_location, end_location, distance_km, fare_amount, payment_method, trip_status, last_updated_timestamp
FROM changes
QUALIFY row_number() OVER (PARTITION BY trip_id, CASE WHEN trip_id IS NULL THEN arrival_day END
                           ORDER BY last_updated_timestamp DESC NULLS LAST, driver_id DESC NULLS LAST, customer_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, trip_start_time DESC NULLS LAST, trip_end_time DESC NULLS LAST, start_location DESC NULLS LAST, end_location DESC NULLS LAST, distance_km DESC NULLS LAST, fare_amount DESC NULLS LAST, payment_method DESC NULLS LAST, trip_status DESC NULLS LAST) = 1
),
payments AS (
  SELECT * FROM (
    SELECT payment_id, trip_id, customer_id, payment_method, payment_status, amount,
           last_updated_timestamp,
           CASE WHEN payment_method = 'Card' AND payment_status = 'Success' THEN 'online-sucess'
                WHEN payment_method = 'Card' AND payment_status = 'Failed' THEN 'online-failed'
                WHEN payment_method = 'Card' AND payment_status = 'Pending' THEN 'online-pending'
                ELSE 'offline' END AS online_payment_status
    FROM ride_payment_log
  )
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_updated_timestamp DESC NULLS LAST, trip_id DESC NULLS LAST, customer_id DESC NULLS LAST, payment_method DESC NULLS LAST, payment_status DESC NULLS LAST, amount DESC NULLS LAST, online_payment_status DESC NULLS LAST) = 1
),
paid AS (
  SELECT trip_id, count(*) AS payments,
         sum(CASE WHEN payment_status = 'Success' THEN amount END) AS paid_amount
  FROM payments WHERE trip_id IS NOT NULL GROUP BY trip_id
),
t AS (SELECT trip_id, trip_status, fare_amount FROM trips WHERE trip_id IS NOT NULL)
SELECT coalesce(t.trip_id, p.trip_id) AS trip_id, t.trip_status, t.fare_amount,
       coalesce(p.payments, 0) AS payments, p.paid_amount,
       CASE WHEN t.trip_id IS NULL THEN 'no_trip'
            WHEN p.trip_id IS NULL THEN 'no_payment'
            WHEN t.trip_status = 'Completed' AND (p.paid_amount IS NULL OR t.fare_amount IS NULL
                 OR abs(CAST(p.paid_amount AS DECIMAL(20,6)) - CAST(t.fare_amount AS DECIMAL(20,6))) > 0.005)
                 THEN 'amount_mismatch'
            ELSE 'ok' END AS state
FROM t FULL OUTER JOIN paid p ON t.trip_id = p.trip_id
