-- uses: customer_messages
SELECT * FROM customer_messages WHERE customer_id IS NOT NULL
