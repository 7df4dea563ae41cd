-- uses: clean_orders
SELECT make_timestamptz(CAST(floor(epoch_us(event_timestamp) / 3600000000) * 3600000000 AS BIGINT)) AS hour_start,
  CAST(count(order_id) AS BIGINT) AS total_orders, sum(quantity * unit_price) AS total_revenue, avg(discount) AS avg_discount
FROM clean_orders GROUP BY 1
