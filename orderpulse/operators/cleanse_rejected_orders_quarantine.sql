-- Every rejected bronze row with raw values (customer masked), its score and all failed rules.
WITH scored AS (
  SELECT *,
    CAST(greatest(0, 10
      - CASE WHEN customer_id IS NULL OR customer_id = '' THEN 2 ELSE 0 END
      - CASE WHEN product_id IS NULL OR product_id = '' THEN 2 ELSE 0 END
      - CASE WHEN quantity IS NULL OR quantity < 1 THEN 3 ELSE 0 END
      - CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 3 ELSE 0 END
      - CASE WHEN coalesce(discount, 0.0) < 0 OR coalesce(discount, 0.0) > 1 THEN 2 ELSE 0 END) AS DOUBLE) / 10.0 AS score
  FROM order_events
), flagged AS (
  SELECT *, list_filter([
      CASE WHEN NOT (score > 0.7) THEN 'quality_gate' END,
      CASE WHEN event_timestamp IS NULL THEN 'valid_event_timestamp' END,
      CASE WHEN order_id IS NULL THEN 'valid_order_id' END,
      CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 'valid_price' END,
      CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'valid_quantity' END], lambda x: x IS NOT NULL) AS reasons
  FROM scored
)
SELECT order_id, CASE WHEN customer_id IS NULL OR customer_id = '' THEN NULL ELSE sha256(customer_id) END AS customer_id,
  product_id, category, quantity, unit_price, discount, payment_method, device_type, event_timestamp, source_file,
  arrived_at, score AS quality_score, reasons
FROM flagged WHERE len(reasons) > 0
