-- uses: customer_messages
SELECT customer_id, name, created_at AS customer_created_at, membership_level, shipping_address
FROM customer_messages
