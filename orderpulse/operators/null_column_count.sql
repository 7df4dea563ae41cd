-- Per UTC hour of events with a time: rows, and event columns that are NULL in every row.
SELECT
  make_timestamptz(CAST(floor(epoch_us(event_timestamp) / 3600000000) * 3600000000 AS BIGINT)) AS run_hour,
  CAST(count(*) AS BIGINT) AS rows,
  CAST((count(order_id) = 0)::INT + (count(customer_id) = 0)::INT + (count(product_id) = 0)::INT
     + (count(category) = 0)::INT + (count(quantity) = 0)::INT + (count(unit_price) = 0)::INT
     + (count(discount) = 0)::INT + (count(payment_method) = 0)::INT + (count(device_type) = 0)::INT
     + (count(event_timestamp) = 0)::INT AS INTEGER) AS null_column_count
FROM order_events
WHERE event_timestamp IS NOT NULL
GROUP BY 1
