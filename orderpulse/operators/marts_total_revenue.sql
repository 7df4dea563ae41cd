-- uses: clean_orders
SELECT sum(quantity * unit_price) AS total_revenue FROM clean_orders
