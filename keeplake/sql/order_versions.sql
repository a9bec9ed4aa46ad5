-- uses: order_messages
SELECT * FROM order_messages WHERE order_id IS NOT NULL
