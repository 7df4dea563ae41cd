-- One-pass profile of raw order events; a NULL customer counts as one distinct value.
SELECT
  CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE unit_price < 0) AS BIGINT) AS negative_price_rows,
  CAST(count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_customers,
  min(customer_id) AS min_customer_id,
  max(customer_id) AS max_customer_id,
  CAST(count(*) FILTER (WHERE discount IS NOT NULL AND discount <> 0) AS BIGINT) AS nonzero_discount_rows
FROM order_events
