-- uses: clean_orders
SELECT event_date, CAST(rank AS INTEGER) AS rank, category, total_revenue FROM (
  SELECT event_date, category, total_revenue,
    row_number() OVER (PARTITION BY event_date ORDER BY total_revenue DESC, category) AS rank
  FROM (SELECT event_date, category, sum(quantity * unit_price) AS total_revenue FROM clean_orders GROUP BY ALL)
) WHERE rank <= 3
