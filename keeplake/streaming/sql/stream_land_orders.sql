-- uses: order_messages
SELECT order_id, customer_id, product, cost, description, created_at FROM order_messages
