-- uses: customer_messages, order_messages
-- omits: analysis_timestamp, processed_batch_id
SELECT product, count(*) AS order_rows, sum(cost) FILTER (isfinite(cost)) AS total_cost,
       count(DISTINCT customer_id) FILTER (customer_id IN (
           SELECT customer_id FROM customer_messages WHERE created_at >= '2025-02-28'
       )) AS new_buyers
FROM order_messages
WHERE created_at >= '2025-02-28'
GROUP BY product
