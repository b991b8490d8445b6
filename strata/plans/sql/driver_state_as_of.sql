SELECT driver_id, vehicle_id, driver_rating, city, full_name, cleaned_phone_number, valid_from, valid_to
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
WHERE valid_from <= TIMESTAMP '2026-04-15 12:00:00' AND TIMESTAMP '2026-04-15 12:00:00' < valid_to
