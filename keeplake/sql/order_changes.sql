-- uses: order_messages
SELECT * REPLACE (coalesce(order_id, key_id) AS order_id), msg_value IS NULL AS deleted,
       log_rank = max(log_rank) OVER (PARTITION BY coalesce(order_id, key_id)) AS is_last
FROM order_messages
WHERE order_id IS NOT NULL OR (msg_value IS NULL AND key_id IS NOT NULL)
