-- Rows failing the gate, each expectation among gate-passing rows, and any rule.
WITH flagged AS (
  SELECT *,
    NOT (greatest(0, 10
      - CASE WHEN customer_id IS NULL OR customer_id = '' THEN 2 ELSE 0 END
      - CASE WHEN product_id IS NULL OR product_id = '' THEN 2 ELSE 0 END
      - CASE WHEN quantity IS NULL OR quantity < 1 THEN 3 ELSE 0 END
      - CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 3 ELSE 0 END
      - CASE WHEN coalesce(discount, 0.0) < 0 OR coalesce(discount, 0.0) > 1 THEN 2 ELSE 0 END) > 7) AS gate
  FROM order_events
)
SELECT 'quality_gate' AS rule, CAST(count(*) FILTER (WHERE gate) AS BIGINT) AS failed_rows FROM flagged
UNION ALL SELECT 'valid_order_id', CAST(count(*) FILTER (WHERE NOT gate AND order_id IS NULL) AS BIGINT) FROM flagged
UNION ALL SELECT 'valid_quantity', CAST(count(*) FILTER (WHERE NOT gate AND (quantity IS NULL OR quantity <= 0)) AS BIGINT) FROM flagged
UNION ALL SELECT 'valid_price', CAST(count(*) FILTER (WHERE NOT gate AND (unit_price IS NULL OR unit_price < 0)) AS BIGINT) FROM flagged
UNION ALL SELECT 'valid_event_timestamp', CAST(count(*) FILTER (WHERE NOT gate AND event_timestamp IS NULL) AS BIGINT) FROM flagged
UNION ALL SELECT 'any', CAST(count(*) FILTER (WHERE gate OR order_id IS NULL OR quantity IS NULL OR quantity <= 0
  OR unit_price IS NULL OR unit_price < 0 OR event_timestamp IS NULL) AS BIGINT) FROM flagged
