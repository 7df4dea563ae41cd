-- Rule violations of raw order events in one pass.
SELECT
  CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_order_ids,
  CAST(count(*) FILTER (WHERE unit_price IS NULL OR unit_price < 0) AS BIGINT) AS invalid_unit_price,
  CAST(count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0) AS BIGINT) AS invalid_quantity,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer_ids,
  CAST(count(*) FILTER (WHERE discount < 0) AS BIGINT) AS invalid_discount,
  CAST(count(*) FILTER (WHERE order_id IS NULL)
     + count(*) FILTER (WHERE unit_price IS NULL OR unit_price < 0)
     + count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0)
     + count(*) FILTER (WHERE customer_id IS NULL)
     + count(*) FILTER (WHERE discount < 0) AS BIGINT) AS total_violations
FROM order_events
