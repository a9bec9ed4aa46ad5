-- uses: customer_messages
SELECT * REPLACE (coalesce(customer_id, key_id) AS customer_id), msg_value IS NULL AS deleted,
       log_rank = max(log_rank) OVER (PARTITION BY coalesce(customer_id, key_id)) AS is_last
FROM customer_messages
WHERE customer_id IS NOT NULL OR (msg_value IS NULL AND key_id IS NOT NULL)
