-- Clean orders: fill, normalise, mask, score, gate, validate, then keep the latest version per key.
-- Category case mapping is DuckDB's simple mapping, which equals the full mapping for text
-- without special-casing letters such as the German sharp s.
WITH staged AS (
  SELECT *,
    upper(regexp_replace(category,
      '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$',
      '', 'g')) AS category_upper
  FROM order_events
), scored AS (
  SELECT
    order_id,
    CASE WHEN customer_id IS NULL OR customer_id = '' THEN NULL ELSE sha256(customer_id) END AS customer_id,
    product_id,
    CASE
      WHEN category IS NULL OR category = '' THEN 'Unknown'
      WHEN category_upper IN ('ELECTRONICS', 'ELECT.', 'ELEC') THEN 'Electronics'
      WHEN category_upper IN ('APPAREL', 'APP') THEN 'Apparel'
      WHEN category_upper IN ('BEAUTY', 'BEAUTY PRODUCTS') THEN 'Beauty'
      WHEN category_upper IN ('SPORTS', 'SPORT') THEN 'Sports'
      ELSE array_to_string(list_transform(regexp_extract_all(category_upper, '\p{L}+|\P{L}'),
                                          lambda t: upper(t[1]) || lower(t[2:])), '')
    END AS category,
    quantity, unit_price, coalesce(discount, 0.0) AS discount, payment_method, device_type, event_timestamp,
    arrived_at AS processing_time,
    CAST(greatest(0, 10
      - CASE WHEN customer_id IS NULL OR customer_id = '' THEN 2 ELSE 0 END
      - CASE WHEN product_id IS NULL OR product_id = '' THEN 2 ELSE 0 END
      - CASE WHEN quantity IS NULL OR quantity < 1 THEN 3 ELSE 0 END
      - CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 3 ELSE 0 END
      - CASE WHEN coalesce(discount, 0.0) < 0 OR coalesce(discount, 0.0) > 1 THEN 2 ELSE 0 END) AS DOUBLE) / 10.0 AS quality_score
  FROM staged
), kept AS (
  SELECT * FROM scored
  WHERE quality_score > 0.7 AND order_id IS NOT NULL AND quantity > 0 AND unit_price >= 0 AND event_timestamp IS NOT NULL
)
SELECT order_id, customer_id, product_id, category, quantity, unit_price, discount, payment_method, device_type,
  event_timestamp, processing_time,
  DATE '1970-01-01' + CAST(floor(epoch_us(event_timestamp) / 86400000000) AS INTEGER) AS event_date,
  quality_score
FROM kept
QUALIFY row_number() OVER (PARTITION BY order_id, event_timestamp ORDER BY processing_time DESC,
  customer_id DESC NULLS LAST, product_id DESC NULLS LAST, category DESC NULLS LAST, quantity DESC NULLS LAST,
  unit_price DESC NULLS LAST, discount DESC NULLS LAST, payment_method DESC NULLS LAST,
  device_type DESC NULLS LAST, quality_score DESC NULLS LAST) = 1
