-- uses: customer_messages, order_messages
-- omits: analysis_timestamp, processed_batch_id
SELECT customer_id, count(order_id) AS total_orders
FROM customer_messages c JOIN order_messages o USING (customer_id)
WHERE c.created_at >= '2025-02-28' AND o.created_at >= '2025-02-28'
GROUP BY customer_id
