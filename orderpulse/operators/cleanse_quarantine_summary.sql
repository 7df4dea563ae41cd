-- Rejected bronze rows per landing file and failed rule.
WITH scored AS (
  SELECT *,
    greatest(0, 10
      - CASE WHEN customer_id IS NULL OR customer_id = '' THEN 2 ELSE 0 END
      - CASE WHEN product_id IS NULL OR product_id = '' THEN 2 ELSE 0 END
      - CASE WHEN quantity IS NULL OR quantity < 1 THEN 3 ELSE 0 END
      - CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 3 ELSE 0 END
      - CASE WHEN coalesce(discount, 0.0) < 0 OR coalesce(discount, 0.0) > 1 THEN 2 ELSE 0 END) AS tenths
  FROM order_events
), rules AS (
  SELECT source_file, arrived_at, unnest(list_filter([
      CASE WHEN NOT (tenths > 7) THEN 'quality_gate' END,
      CASE WHEN event_timestamp IS NULL THEN 'valid_event_timestamp' END,
      CASE WHEN order_id IS NULL THEN 'valid_order_id' END,
      CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 'valid_price' END,
      CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'valid_quantity' END], lambda x: x IS NOT NULL)) AS rule
  FROM scored
)
SELECT source_file, arrived_at, rule, CAST(count(*) AS BIGINT) AS rejected_rows FROM rules GROUP BY ALL
