-- uses: order_changes, customer_changes
-- omits: churn_probability
SELECT customer_id, count(*) AS total_orders, count(*) FILTER (cancelled) AS cancelled_orders
FROM customer_changes c JOIN order_changes o USING (customer_id)
WHERE c.is_last AND o.is_last AND c.created_at >= '2025-02-28'
  AND o.created_at >= c.created_at AND o.created_at < c.created_at + INTERVAL 1 DAY
GROUP BY customer_id
