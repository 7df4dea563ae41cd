-- uses: clean_orders
SELECT category, CAST(count(order_id) AS BIGINT) AS total_category_orders, sum(quantity * unit_price) AS total_category_revenue
FROM clean_orders GROUP BY category
