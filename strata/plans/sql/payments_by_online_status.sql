SELECT online_payment_status, count(*) AS payments, sum(amount) AS amount
FROM (
SELECT payment_id, trip_id, customer_id, payment_method, payment_status, amount, last_updated_timestamp, online_payment_status
FROM (
  SELECT payment_id, trip_id, customer_id, payment_method, payment_status, amount, last_updated_timestamp AT TIME ZONE 'UTC' AS last_updated_timestamp, CASE WHEN payment_method = 'Card' AND payment_status = 'Success' THEN 'online-sucess' WHEN payment_method = 'Card' AND payment_status = 'Failed' THEN 'online-failed' WHEN payment_method = 'Card' AND payment_status = 'Pending' THEN 'online-pending' ELSE 'offline' END AS online_payment_status
  FROM ride_payment_log
)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_updated_timestamp DESC NULLS LAST, trip_id DESC NULLS LAST, customer_id DESC NULLS LAST, payment_method DESC NULLS LAST, payment_status DESC NULLS LAST, amount DESC NULLS LAST, online_payment_status DESC NULLS LAST) = 1
)
GROUP BY online_payment_status
