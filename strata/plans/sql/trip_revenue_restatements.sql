WITH logged AS (
  SELECT * REPLACE (last_updated_timestamp AT TIME ZONE 'UTC' AS last_updated_timestamp,
                    trip_start_time AT TIME ZONE 'UTC' AS trip_start_time),
         CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_[0-9]+\.csv$', 1), '%Y%m%d') AS DATE) AS run_date
  FROM ride_trip_log
),
marks AS (
  SELECT run_date,
         coalesce(max(max(last_updated_timestamp)) OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  TIMESTAMP '1900-01-01 00:00:00') AS mark,
         row_number() OVER (ORDER BY run_date) = 1 AS first_run
  FROM logged GROUP BY run_date
),
-- The row that each run leaves for a trip, in force until the next run that brings one.
versions AS (
  SELECT *, CASE WHEN trip_id IS NOT NULL THEN lead(run_date) OVER (PARTITION BY trip_id ORDER BY run_date) END AS until
  FROM (
    SELECT l.* FROM logged l JOIN marks m USING (run_date)
    WHERE m.first_run OR l.last_updated_timestamp > m.mark
    QUALIFY row_number() OVER (PARTITION BY trip_id, run_date
      ORDER BY last_updated_timestamp DESC NULLS LAST, driver_id DESC NULLS LAST, customer_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, trip_start_time DESC NULLS LAST, trip_end_time DESC NULLS LAST, start_location DESC NULLS LAST, end_location DESC NULLS LAST, distance_km DESC NULLS LAST, fare_amount DESC NULLS LAST, payment_method DESC NULLS LAST, trip_status DESC NULLS LAST) = 1)
),
counted AS (
  SELECT row_number() OVER () AS version, trip_id, CAST(trip_start_time AS DATE) AS trip_date, fare_amount, run_date, until
  FROM versions WHERE trip_status = 'Completed' AND trip_start_time IS NOT NULL
),
-- Trips as they count before and after each run; a date changed where the two differ.
changed AS (
  SELECT DISTINCT trip_date, run_date FROM counted c
  WHERE NOT EXISTS (SELECT 1 FROM counted o WHERE o.trip_id = c.trip_id AND o.until = c.run_date
                    AND o.trip_date = c.trip_date AND o.fare_amount IS NOT DISTINCT FROM c.fare_amount)
  UNION
  SELECT DISTINCT trip_date, until FROM counted c
  WHERE until IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM counted n WHERE n.trip_id = c.trip_id AND n.run_date = c.until
                    AND n.trip_date = c.trip_date AND n.fare_amount IS NOT DISTINCT FROM c.fare_amount)
)
SELECT g.trip_date, g.run_date,
       count(*) FILTER (WHERE c.run_date <= g.run_date AND (c.until IS NULL OR c.until > g.run_date)) AS completed,
       sum(c.fare_amount) FILTER (WHERE c.run_date <= g.run_date AND (c.until IS NULL OR c.until > g.run_date)) AS fare,
       count(*) FILTER (WHERE c.run_date < g.run_date AND (c.until IS NULL OR c.until >= g.run_date)) AS completed_before,
       sum(c.fare_amount) FILTER (WHERE c.run_date < g.run_date AND (c.until IS NULL OR c.until >= g.run_date)) AS fare_before
FROM changed g JOIN counted c USING (trip_date)
GROUP BY g.trip_date, g.run_date
