-- Quality score of every raw event row, in integer tenths, floored at zero.
SELECT order_id, customer_id, product_id, quantity, unit_price, discount,
  CAST(greatest(0, 10
    - CASE WHEN customer_id IS NULL OR customer_id = '' THEN 2 ELSE 0 END
    - CASE WHEN product_id IS NULL OR product_id = '' THEN 2 ELSE 0 END
    - CASE WHEN quantity IS NULL OR quantity < 1 THEN 3 ELSE 0 END
    - CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 3 ELSE 0 END
    - CASE WHEN discount IS NULL THEN 1 WHEN discount < 0 OR discount > 1 THEN 2 ELSE 0 END) AS DOUBLE) / 10.0 AS quality_score
FROM order_events
