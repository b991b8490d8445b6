SELECT 'DimCustomers' AS table_name, count(*) AS keys, count(*) FILTER (WHERE bad) AS bad_keys
FROM (
  SELECT customer_id,
         bool_or(NOT (valid_from < valid_to)
                 OR (nxt IS NOT NULL AND valid_to <> nxt)
                 OR (valid_to = TIMESTAMP '9999-12-31 00:00:00' AND nxt IS NOT NULL))
         OR count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') <> 1 AS bad
  FROM (
    SELECT customer_id, valid_from, valid_to,
           lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from, valid_to) AS nxt
    FROM (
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
    )
  )
  GROUP BY customer_id
)
UNION ALL
SELECT 'DimDrivers' AS table_name, count(*) AS keys, count(*) FILTER (WHERE bad) AS bad_keys
FROM (
  SELECT driver_id,
         bool_or(NOT (valid_from < valid_to)
                 OR (nxt IS NOT NULL AND valid_to <> nxt)
                 OR (valid_to = TIMESTAMP '9999-12-31 00:00:00' AND nxt IS NOT NULL))
         OR count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') <> 1 AS bad
  FROM (
    SELECT driver_id, valid_from, valid_to,
           lead(valid_from) OVER (PARTITION BY driver_id ORDER BY valid_from, valid_to) AS nxt
    FROM (
WITH changes AS (
  SELECT driver_id, vehicle_id, driver_rating, city, last_updated_timestamp AT TIME ZONE 'UTC' AS last_updated_timestamp, first_name || ' ' || last_name AS full_name, regexp_replace(phone_number, '[^0-9]', '', 'g') AS cleaned_phone_number, CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_[0-9]+\.csv$', 1), '%Y%m%d') AS DATE) AS arrival_day
  FROM ride_driver_log
),
daily AS (
  SELECT * FROM changes
  WHERE driver_id IS NOT NULL AND last_updated_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY driver_id, arrival_day ORDER BY last_updated_timestamp DESC NULLS LAST, vehicle_id DESC NULLS LAST, driver_rating DESC NULLS LAST, city DESC NULLS LAST, full_name DESC NULLS LAST, cleaned_phone_number DESC NULLS LAST) = 1
),
opened AS (
  SELECT *, max(last_updated_timestamp) OVER (PARTITION BY driver_id ORDER BY arrival_day
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_day
  FROM daily
)
SELECT driver_id, vehicle_id, driver_rating, city, last_updated_timestamp, full_name, cleaned_phone_number, CAST(arrival_day AS TIMESTAMP) AS process_timestamp,
       md5(CAST(driver_id AS VARCHAR) || '|' || strftime(last_updated_timestamp, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       last_updated_timestamp AS scd_updated_at,
       last_updated_timestamp AS valid_from,
       coalesce(lead(last_updated_timestamp) OVER (PARTITION BY driver_id ORDER BY last_updated_timestamp),
                TIMESTAMP '9999-12-31 00:00:00') AS valid_to
FROM opened
WHERE before_day IS NULL OR last_updated_timestamp > before_day
    )
  )
  GROUP BY driver_id
)
UNION ALL
SELECT 'DimLocations' AS table_name, count(*) AS keys, count(*) FILTER (WHERE bad) AS bad_keys
FROM (
  SELECT location_id,
         bool_or(NOT (valid_from < valid_to)
                 OR (nxt IS NOT NULL AND valid_to <> nxt)
                 OR (valid_to = TIMESTAMP '9999-12-31 00:00:00' AND nxt IS NOT NULL))
         OR count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') <> 1 AS bad
  FROM (
    SELECT location_id, valid_from, valid_to,
           lead(valid_from) OVER (PARTITION BY location_id ORDER BY valid_from, valid_to) AS nxt
    FROM (
WITH changes AS (
  SELECT location_id, city, state, country, latitude, longitude, last_updated_timestamp AT TIME ZONE 'UTC' AS last_updated_timestamp, CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_[0-9]+\.csv$', 1), '%Y%m%d') AS DATE) AS arrival_day
  FROM ride_location_log
),
daily AS (
  SELECT * FROM changes
  WHERE location_id IS NOT NULL AND last_updated_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, arrival_day ORDER BY last_updated_timestamp DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
),
opened AS (
  SELECT *, max(last_updated_timestamp) OVER (PARTITION BY location_id ORDER BY arrival_day
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_day
  FROM daily
)
SELECT location_id, city, state, country, latitude, longitude, last_updated_timestamp, CAST(arrival_day AS TIMESTAMP) AS process_timestamp,
       md5(CAST(location_id AS VARCHAR) || '|' || strftime(last_updated_timestamp, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       last_updated_timestamp AS scd_updated_at,
       last_updated_timestamp AS valid_from,
       coalesce(lead(last_updated_timestamp) OVER (PARTITION BY location_id ORDER BY last_updated_timestamp),
                TIMESTAMP '9999-12-31 00:00:00') AS valid_to
FROM opened
WHERE before_day IS NULL OR last_updated_timestamp > before_day
    )
  )
  GROUP BY location_id
)
UNION ALL
SELECT 'DimVehicles' AS table_name, count(*) AS keys, count(*) FILTER (WHERE bad) AS bad_keys
FROM (
  SELECT vehicle_id,
         bool_or(NOT (valid_from < valid_to)
                 OR (nxt IS NOT NULL AND valid_to <> nxt)
                 OR (valid_to = TIMESTAMP '9999-12-31 00:00:00' AND nxt IS NOT NULL))
         OR count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') <> 1 AS bad
  FROM (
    SELECT vehicle_id, valid_from, valid_to,
           lead(valid_from) OVER (PARTITION BY vehicle_id ORDER BY valid_from, valid_to) AS nxt
    FROM (
WITH changes AS (
  SELECT vehicle_id, license_plate, model, make, year, vehicle_type, last_updated_timestamp AT TIME ZONE 'UTC' AS last_updated_timestamp, CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_[0-9]+\.csv$', 1), '%Y%m%d') AS DATE) AS arrival_day
  FROM ride_vehicle_log
),
daily AS (
  SELECT * FROM changes
  WHERE vehicle_id IS NOT NULL AND last_updated_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, arrival_day ORDER BY last_updated_timestamp DESC NULLS LAST, license_plate DESC NULLS LAST, model DESC NULLS LAST, make DESC NULLS LAST, year DESC NULLS LAST, vehicle_type DESC NULLS LAST) = 1
),
opened AS (
  SELECT *, max(last_updated_timestamp) OVER (PARTITION BY vehicle_id ORDER BY arrival_day
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_day
  FROM daily
)
SELECT vehicle_id, license_plate, model, make, year, vehicle_type, last_updated_timestamp, CAST(arrival_day AS TIMESTAMP) AS process_timestamp,
       md5(CAST(vehicle_id AS VARCHAR) || '|' || strftime(last_updated_timestamp, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       last_updated_timestamp AS scd_updated_at,
       last_updated_timestamp AS valid_from,
       coalesce(lead(last_updated_timestamp) OVER (PARTITION BY vehicle_id ORDER BY last_updated_timestamp),
                TIMESTAMP '9999-12-31 00:00:00') AS valid_to
FROM opened
WHERE before_day IS NULL OR last_updated_timestamp > before_day
    )
  )
  GROUP BY vehicle_id
)
UNION ALL
SELECT 'DimPayments' AS table_name, count(*) AS keys, count(*) FILTER (WHERE bad) AS bad_keys
FROM (
  SELECT payment_id,
         bool_or(NOT (valid_from < valid_to)
                 OR (nxt IS NOT NULL AND valid_to <> nxt)
                 OR (valid_to = TIMESTAMP '9999-12-31 00:00:00' AND nxt IS NOT NULL))
         OR count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') <> 1 AS bad
  FROM (
    SELECT payment_id, valid_from, valid_to,
           lead(valid_from) OVER (PARTITION BY payment_id ORDER BY valid_from, valid_to) AS nxt
    FROM (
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
    )
  )
  GROUP BY payment_id
)
UNION ALL
SELECT 'FactTrips' AS table_name, count(*) AS keys, count(*) FILTER (WHERE bad) AS bad_keys
FROM (
  SELECT trip_id,
         bool_or(NOT (valid_from < valid_to)
                 OR (nxt IS NOT NULL AND valid_to <> nxt)
                 OR (valid_to = TIMESTAMP '9999-12-31 00:00:00' AND nxt IS NOT NULL))
         OR count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') <> 1 AS bad
  FROM (
    SELECT trip_id, valid_from, valid_to,
           lead(valid_from) OVER (PARTITION BY trip_id ORDER BY valid_from, valid_to) AS nxt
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
  )
  GROUP BY trip_id
)
