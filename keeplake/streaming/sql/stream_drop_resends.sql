-- uses: order_versions
SELECT DISTINCT order_id, customer_id, product, cost, description, created_at FROM order_versions
