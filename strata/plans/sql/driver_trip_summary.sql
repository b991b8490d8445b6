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

), drivers AS (
SELECT driver_id, vehicle_id, driver_rating, city, last_updated_timestamp, full_name, cleaned_phone_number
FROM (
  SELECT driver_id, vehicle_id, driver_rating, city, last_updated_timestamp AT TIME ZONE 'UTC' AS last_updated_timestamp, first_name || ' ' || last_name AS full_name, regexp_replace(phone_number, '[^0-9]', '', 'g') AS cleaned_phone_number
  FROM ride_driver_log
)
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY last_updated_timestamp DESC NULLS LAST, vehicle_id DESC NULLS LAST, driver_rating DESC NULLS LAST, city DESC NULLS LAST, full_name DESC NULLS LAST, cleaned_phone_number DESC NULLS LAST) = 1
)
SELECT t.driver_id, t.trips, d.full_name, d.driver_rating
FROM (SELECT driver_id, count(*) AS trips FROM trips WHERE driver_id IS NOT NULL GROUP BY driver_id) t
LEFT JOIN drivers d ON d.driver_id = t.driver_id
