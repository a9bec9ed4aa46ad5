-- uses: order_changes
SELECT customer_id, count(*) AS total_orders, count(*) FILTER (cancelled) AS cancelled_orders,
       count(DISTINCT product) AS unique_products, sum(cost) AS total_spent,
       max(created_at) AS last_order_time
FROM order_changes
WHERE is_last AND NOT deleted AND customer_id IS NOT NULL
GROUP BY customer_id
