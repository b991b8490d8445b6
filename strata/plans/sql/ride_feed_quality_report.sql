SELECT 'customers' AS feed,
       (SELECT count(*) FROM ride_customer_log) AS rows,
       (SELECT count(*) FROM ride_customer_log WHERE customer_id IS NULL) AS null_keys,
       (SELECT count(*) FROM ride_customer_log WHERE last_updated_timestamp IS NULL) AS null_times,
       (SELECT count(*) FROM ride_customer_log) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, first_name, last_name, email, phone_number, city, signup_date, last_updated_timestamp FROM ride_customer_log)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT 1 FROM (
           SELECT customer_id FROM (SELECT DISTINCT customer_id, first_name, last_name, email, phone_number, city, signup_date, last_updated_timestamp FROM ride_customer_log) d
           WHERE customer_id IS NOT NULL AND last_updated_timestamp IS NOT NULL
           QUALIFY last_updated_timestamp = max(last_updated_timestamp) OVER (PARTITION BY customer_id)
       ) GROUP BY customer_id HAVING count(*) >= 2)) AS tied_keys,
       (SELECT count(*) FROM ride_customer_log
        WHERE date_diff('day', CAST(last_updated_timestamp AT TIME ZONE 'UTC' AS DATE), CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_[0-9]+\.csv$', 1), '%Y%m%d') AS DATE)) >= 2) AS late_rows
UNION ALL
SELECT 'drivers' AS feed,
       (SELECT count(*) FROM ride_driver_log) AS rows,
       (SELECT count(*) FROM ride_driver_log WHERE driver_id IS NULL) AS null_keys,
       (SELECT count(*) FROM ride_driver_log WHERE last_updated_timestamp IS NULL) AS null_times,
       (SELECT count(*) FROM ride_driver_log) - (SELECT count(*) FROM (SELECT DISTINCT driver_id, first_name, last_name, phone_number, vehicle_id, driver_rating, city, last_updated_timestamp FROM ride_driver_log)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT 1 FROM (
           SELECT driver_id FROM (SELECT DISTINCT driver_id, first_name, last_name, phone_number, vehicle_id, driver_rating, city, last_updated_timestamp FROM ride_driver_log) d
           WHERE driver_id IS NOT NULL AND last_updated_timestamp IS NOT NULL
           QUALIFY last_updated_timestamp = max(last_updated_timestamp) OVER (PARTITION BY driver_id)
       ) GROUP BY driver_id HAVING count(*) >= 2)) AS tied_keys,
       (SELECT count(*) FROM ride_driver_log
        WHERE date_diff('day', CAST(last_updated_timestamp AT TIME ZONE 'UTC' AS DATE), CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_[0-9]+\.csv$', 1), '%Y%m%d') AS DATE)) >= 2) AS late_rows
UNION ALL
SELECT 'vehicles' AS feed,
       (SELECT count(*) FROM ride_vehicle_log) AS rows,
       (SELECT count(*) FROM ride_vehicle_log WHERE vehicle_id IS NULL) AS null_keys,
       (SELECT count(*) FROM ride_vehicle_log WHERE last_updated_timestamp IS NULL) AS null_times,
       (SELECT count(*) FROM ride_vehicle_log) - (SELECT count(*) FROM (SELECT DISTINCT vehicle_id, license_plate, model, make, year, vehicle_type, last_updated_timestamp FROM ride_vehicle_log)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT 1 FROM (
           SELECT vehicle_id FROM (SELECT DISTINCT vehicle_id, license_plate, model, make, year, vehicle_type, last_updated_timestamp FROM ride_vehicle_log) d
           WHERE vehicle_id IS NOT NULL AND last_updated_timestamp IS NOT NULL
           QUALIFY last_updated_timestamp = max(last_updated_timestamp) OVER (PARTITION BY vehicle_id)
       ) GROUP BY vehicle_id HAVING count(*) >= 2)) AS tied_keys,
       (SELECT count(*) FROM ride_vehicle_log
        WHERE date_diff('day', CAST(last_updated_timestamp AT TIME ZONE 'UTC' AS DATE), CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_[0-9]+\.csv$', 1), '%Y%m%d') AS DATE)) >= 2) AS late_rows
UNION ALL
SELECT 'locations' AS feed,
       (SELECT count(*) FROM ride_location_log) AS rows,
       (SELECT count(*) FROM ride_location_log WHERE location_id IS NULL) AS null_keys,
       (SELECT count(*) FROM ride_location_log WHERE last_updated_timestamp IS NULL) AS null_times,
       (SELECT count(*) FROM ride_location_log) - (SELECT count(*) FROM (SELECT DISTINCT location_id, city, state, country, latitude, longitude, last_updated_timestamp FROM ride_location_log)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT 1 FROM (
           SELECT location_id FROM (SELECT DISTINCT location_id, city, state, country, latitude, longitude, last_updated_timestamp FROM ride_location_log) d
           WHERE location_id IS NOT NULL AND last_updated_timestamp IS NOT NULL
           QUALIFY last_updated_timestamp = max(last_updated_timestamp) OVER (PARTITION BY location_id)
       ) GROUP BY location_id HAVING count(*) >= 2)) AS tied_keys,
       (SELECT count(*) FROM ride_location_log
        WHERE date_diff('day', CAST(last_updated_timestamp AT TIME ZONE 'UTC' AS DATE), CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_[0-9]+\.csv$', 1), '%Y%m%d') AS DATE)) >= 2) AS late_rows
UNION ALL
SELECT 'trips' AS feed,
       (SELECT count(*) FROM ride_trip_log) AS rows,
       (SELECT count(*) FROM ride_trip_log WHERE trip_id IS NULL) AS null_keys,
       (SELECT count(*) FROM ride_trip_log WHERE last_updated_timestamp IS NULL) AS null_times,
       (SELECT count(*) FROM ride_trip_log) - (SELECT count(*) FROM (SELECT DISTINCT trip_id, driver_id, customer_id, vehicle_id, trip_start_time, trip_end_time, start_location, end_location, distance_km, fare_amount, payment_method, trip_status, last_updated_timestamp FROM ride_trip_log)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT 1 FROM (
           SELECT trip_id FROM (SELECT DISTINCT trip_id, driver_id, customer_id, vehicle_id, trip_start_time, trip_end_time, start_location, end_location, distance_km, fare_amount, payment_method, trip_status, last_updated_timestamp FROM ride_trip_log) d
           WHERE trip_id IS NOT NULL AND last_updated_timestamp IS NOT NULL
           QUALIFY last_updated_timestamp = max(last_updated_timestamp) OVER (PARTITION BY trip_id)
       ) GROUP BY trip_id HAVING count(*) >= 2)) AS tied_keys,
       (SELECT count(*) FROM ride_trip_log
        WHERE date_diff('day', CAST(last_updated_timestamp AT TIME ZONE 'UTC' AS DATE), CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_[0-9]+\.csv$', 1), '%Y%m%d') AS DATE)) >= 2) AS late_rows
UNION ALL
SELECT 'payments' AS feed,
       (SELECT count(*) FROM ride_payment_log) AS rows,
       (SELECT count(*) FROM ride_payment_log WHERE payment_id IS NULL) AS null_keys,
       (SELECT count(*) FROM ride_payment_log WHERE last_updated_timestamp IS NULL) AS null_times,
       (SELECT count(*) FROM ride_payment_log) - (SELECT count(*) FROM (SELECT DISTINCT payment_id, trip_id, customer_id, payment_method, payment_status, amount, last_updated_timestamp FROM ride_payment_log)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT 1 FROM (
           SELECT payment_id FROM (SELECT DISTINCT payment_id, trip_id, customer_id, payment_method, payment_status, amount, last_updated_timestamp FROM ride_payment_log) d
           WHERE payment_id IS NOT NULL AND last_updated_timestamp IS NOT NULL
           QUALIFY last_updated_timestamp = max(last_updated_timestamp) OVER (PARTITION BY payment_id)
       ) GROUP BY payment_id HAVING count(*) >= 2)) AS tied_keys,
       (SELECT count(*) FROM ride_payment_log
        WHERE date_diff('day', CAST(last_updated_timestamp AT TIME ZONE 'UTC' AS DATE), CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_[0-9]+\.csv$', 1), '%Y%m%d') AS DATE)) >= 2) AS late_rows
