WITH marks AS (
  SELECT arrival_day,
         coalesce(max(day_max) OVER (ORDER BY arrival_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  TIMESTAMP '1900-01-01 00:00:00') AS mark,
         row_number() OVER (ORDER BY arrival_day) = 1 AS first_day
  FROM (SELECT CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_[0-9]+\.csv$', 1), '%Y%m%d') AS DATE) AS arrival_day, max(last_updated_timestamp AT TIME ZONE 'UTC') AS day_max
        FROM ride_trip_log GROUP BY 1)
)
SELECT trip_id, last_updated_timestamp AT TIME ZONE 'UTC' AS last_updated_timestamp, trip_status, source_file, m.mark
FROM ride_trip_log l JOIN marks m ON m.arrival_day = CAST(strptime(regexp_extract(l.source_file, '_([0-9]{8})_[0-9]+\.csv$', 1), '%Y%m%d') AS DATE)
WHERE NOT m.first_day AND (l.last_updated_timestamp IS NULL OR (l.last_updated_timestamp AT TIME ZONE 'UTC') <= m.mark)
