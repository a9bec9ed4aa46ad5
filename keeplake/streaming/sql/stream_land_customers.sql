-- uses: customer_messages
-- omits: processed_at
SELECT customer_id, name, birthday, membership_level, shipping_address, created_at
FROM customer_messages
