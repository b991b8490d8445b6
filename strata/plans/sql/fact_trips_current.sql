SELECT trip_id, trip_status, fare_amount, last_updated_timestamp, valid_from
FROM (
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
),
daily AS (
  SELECT * FROM changes
  WHERE trip_id IS NOT NULL AND last_updated_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id, arrival_day ORDER BY last_updated_timestamp DESC NULLS LAST, driver_id DESC NULLS LAST, customer_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, trip_start_time DESC NULLS LAST, trip_end_time DESC NULLS LAST, start_location DESC NULLS LAST, end_location DESC NULLS LAST, distance_km DESC NULLS LAST, fare_amount DESC NULLS LAST, payment_method DESC NULLS LAST, trip_status DESC NULLS LAST) = 1
),
opened AS (
  SELECT *, max(last_updated_timestamp) OVER (PARTITION BY trip_id ORDER BY arrival_day
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_day
  FROM daily
)
SELECT trip_id, driver_id, customer_id, vehicle_id, trip_start_time, trip_end_time, start_location, end_location, distance_km, fare_amount, payment_method, trip_status, last_updated_timestamp,
       md5(CAST(trip_id AS VARCHAR) || '|' || strftime(last_updated_timestamp, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       last_updated_timestamp AS scd_updated_at,
       last_updated_timestamp AS valid_from,
       coalesce(lead(last_updated_timestamp) OVER (PARTITION BY trip_id ORDER BY last_updated_timestamp),
                TIMESTAMP '9999-12-31 00:00:00') AS valid_to
FROM opened
WHERE before_day IS NULL OR last_updated_timestamp > before_day
)
WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00'
