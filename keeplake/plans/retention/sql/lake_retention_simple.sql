-- uses: landed_customers, landed_orders
-- omits: analysis_timestamp
SELECT customer_id, count(order_id) AS total_orders, 0::BIGINT AS processed_batch_id
FROM landed_customers c JOIN landed_orders o USING (customer_id)
WHERE c.created_at >= '2025-02-21' AND o.created_at >= '2025-02-21'
GROUP BY customer_id
