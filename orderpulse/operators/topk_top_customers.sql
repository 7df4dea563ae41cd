-- uses: clean_orders
SELECT CAST(row_number() OVER (ORDER BY total_lifetime_spend DESC, customer_id) AS INTEGER) AS rank, customer_id, total_lifetime_spend
FROM (SELECT customer_id, sum(quantity * unit_price - discount) AS total_lifetime_spend
      FROM clean_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY total_lifetime_spend DESC, customer_id LIMIT 10
