SELECT 'customers' AS table_name, count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS rows FROM ride_customer_log
UNION ALL
SELECT 'drivers' AS table_name, count(DISTINCT driver_id) + max(CASE WHEN driver_id IS NULL THEN 1 ELSE 0 END) AS rows FROM ride_driver_log
UNION ALL
SELECT 'locations' AS table_name, count(DISTINCT location_id) + max(CASE WHEN location_id IS NULL THEN 1 ELSE 0 END) AS rows FROM ride_location_log
UNION ALL
SELECT 'vehicles' AS table_name, count(DISTINCT vehicle_id) + max(CASE WHEN vehicle_id IS NULL THEN 1 ELSE 0 END) AS rows FROM ride_vehicle_log
UNION ALL
SELECT 'payments' AS table_name, count(DISTINCT payment_id) + max(CASE WHEN payment_id IS NULL THEN 1 ELSE 0 END) AS rows FROM ride_payment_log
UNION ALL
SELECT 'trips_v2' AS table_name, count(DISTINCT trip_id) + max(CASE WHEN trip_id IS NULL THEN 1 ELSE 0 END) AS rows FROM ride_trip_log
