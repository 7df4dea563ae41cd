-- uses: clean_orders
, v AS (
  SELECT CAST(count(*) AS BIGINT) AS total_rows,
    CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_order_ids,
    CAST(count(*) FILTER (WHERE unit_price IS NULL OR unit_price < 0) AS BIGINT) AS invalid_unit_price,
    CAST(count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0) AS BIGINT) AS invalid_quantity,
    CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer_ids,
    CAST(count(*) FILTER (WHERE discount < 0) AS BIGINT) AS invalid_discount
  FROM clean_orders
), b AS (
  SELECT count(*) AS bronze_rows,
    count(*) FILTER (WHERE NOT ((greatest(0, 10
      - CASE WHEN customer_id IS NULL OR customer_id = '' THEN 2 ELSE 0 END
      - CASE WHEN product_id IS NULL OR product_id = '' THEN 2 ELSE 0 END
      - CASE WHEN quantity IS NULL OR quantity < 1 THEN 3 ELSE 0 END
      - CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 3 ELSE 0 END
      - CASE WHEN coalesce(discount, 0.0) < 0 OR coalesce(discount, 0.0) > 1 THEN 2 ELSE 0 END) > 7)
      AND order_id IS NOT NULL AND quantity > 0 AND unit_price >= 0 AND event_timestamp IS NOT NULL)) AS rows_dropped
  FROM order_events
), lw AS (
  SELECT written_at, operation FROM write_history
  WHERE table_name = 'lake.shop.clean_orders'
    AND operation IN ('WRITE', 'MERGE', 'CREATE TABLE AS SELECT', 'REPLACE TABLE AS SELECT', 'STREAMING UPDATE')
  ORDER BY written_at DESC, version DESC LIMIT 1
)
SELECT v.*,
  CAST(null_order_ids + invalid_unit_price + invalid_quantity + null_customer_ids + invalid_discount AS BIGINT) AS total_violations,
  CASE WHEN null_order_ids + invalid_unit_price + invalid_quantity + null_customer_ids + invalid_discount = 0 THEN 'PASS' ELSE 'FAIL' END AS quality_status,
  CAST(bronze_rows - rows_dropped AS BIGINT) AS rows_passed,
  CAST(rows_dropped AS BIGINT) AS rows_dropped,
  CASE WHEN bronze_rows > 0 THEN floor((100.0 * (bronze_rows - rows_dropped) / bronze_rows) * 100 + 0.5) / 100 ELSE 0.0 END AS pass_rate_pct,
  (SELECT written_at FROM lw) AS last_run_timestamp,
  (SELECT operation FROM lw) AS last_operation
FROM v, b
