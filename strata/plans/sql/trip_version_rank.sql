SELECT trip_id, last_updated_timestamp AT TIME ZONE 'UTC' AS last_updated_timestamp, trip_status, source_file,
       row_number() OVER (PARTITION BY trip_id ORDER BY last_updated_timestamp DESC NULLS LAST,
           driver_id DESC NULLS LAST, customer_id DESC NULLS LAST, vehicle_id DESC NULLS LAST,
           trip_start_time DESC NULLS LAST, trip_end_time DESC NULLS LAST, start_location DESC NULLS LAST,
           end_location DESC NULLS LAST, distance_km DESC NULLS LAST, fare_amount DESC NULLS LAST,
           payment_method DESC NULLS LAST, trip_status DESC NULLS LAST, source_file DESC NULLS LAST) AS version_rank
FROM ride_trip_log
