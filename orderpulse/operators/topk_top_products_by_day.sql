-- uses: clean_orders
SELECT event_date, CAST(rank AS INTEGER) AS rank, product_id, total_revenue FROM (
  SELECT event_date, product_id, total_revenue,
    row_number() OVER (PARTITION BY event_date ORDER BY total_revenue DESC, product_id) AS rank
  FROM (SELECT event_date, product_id, sum(quantity * unit_price) AS total_revenue FROM clean_orders
        WHERE product_id IS NOT NULL AND product_id <> '' GROUP BY ALL)
) WHERE rank <= 5
