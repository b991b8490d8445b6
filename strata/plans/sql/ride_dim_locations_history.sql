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
