-- Every bronze row is rejected, superseded or kept.
WITH flagged AS (
  SELECT order_id, event_timestamp,
    (greatest(0, 10
      - CASE WHEN customer_id IS NULL OR customer_id = '' THEN 2 ELSE 0 END
      - CASE WHEN product_id IS NULL OR product_id = '' THEN 2 ELSE 0 END
      - CASE WHEN quantity IS NULL OR quantity < 1 THEN 3 ELSE 0 END
      - CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 3 ELSE 0 END
      - CASE WHEN coalesce(discount, 0.0) < 0 OR coalesce(discount, 0.0) > 1 THEN 2 ELSE 0 END) > 7
     AND order_id IS NOT NULL AND quantity > 0 AND unit_price >= 0 AND event_timestamp IS NOT NULL) AS keep
  FROM order_events
), totals AS (
  SELECT count(*) FILTER (WHERE NOT keep) AS rejected,
         count(*) FILTER (WHERE keep) AS accepted,
         (SELECT count(*) FROM (SELECT DISTINCT order_id, event_timestamp FROM flagged WHERE keep)) AS kept
  FROM flagged
)
SELECT 'rejected' AS fate, CAST(rejected AS BIGINT) AS row_count FROM totals
UNION ALL SELECT 'superseded', CAST(accepted - kept AS BIGINT) FROM totals
UNION ALL SELECT 'kept', CAST(kept AS BIGINT) FROM totals
