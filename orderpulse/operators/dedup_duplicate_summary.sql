-- Per landing file: rows, repeats inside it, replays of earlier files and corrections of earlier keys.
WITH per_file AS (
  SELECT source_file, arrived_at, order_id, customer_id, product_id, category, quantity, unit_price, discount,
    payment_method, device_type, event_timestamp, count(*) AS n
  FROM order_events GROUP BY ALL
), content_first AS (
  SELECT order_id, customer_id, product_id, category, quantity, unit_price, discount, payment_method, device_type,
    event_timestamp, min(arrived_at) AS content_first
  FROM per_file GROUP BY ALL
), key_first AS (
  SELECT order_id, event_timestamp, min(arrived_at) AS key_first
  FROM per_file WHERE order_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL
)
SELECT p.source_file, p.arrived_at,
  CAST(sum(p.n) AS BIGINT) AS row_count,
  CAST(sum(p.n - 1) AS BIGINT) AS repeated_rows,
  CAST(sum(CASE WHEN c.content_first < p.arrived_at THEN p.n ELSE 0 END) AS BIGINT) AS replayed_rows,
  CAST(sum(CASE WHEN k.key_first < p.arrived_at AND NOT (c.content_first < p.arrived_at) THEN p.n ELSE 0 END) AS BIGINT) AS corrected_rows
FROM per_file p
JOIN content_first c
  ON p.order_id IS NOT DISTINCT FROM c.order_id AND p.customer_id IS NOT DISTINCT FROM c.customer_id
 AND p.product_id IS NOT DISTINCT FROM c.product_id AND p.category IS NOT DISTINCT FROM c.category
 AND p.quantity IS NOT DISTINCT FROM c.quantity AND p.unit_price IS NOT DISTINCT FROM c.unit_price
 AND p.discount IS NOT DISTINCT FROM c.discount AND p.payment_method IS NOT DISTINCT FROM c.payment_method
 AND p.device_type IS NOT DISTINCT FROM c.device_type AND p.event_timestamp IS NOT DISTINCT FROM c.event_timestamp
LEFT JOIN key_first k ON p.order_id = k.order_id AND p.event_timestamp = k.event_timestamp
GROUP BY p.source_file, p.arrived_at
