-- uses: order_changes, latest_landed_orders
SELECT * FROM latest_landed_orders ANTI JOIN order_changes USING (order_id)
UNION ALL
SELECT order_id, customer_id, product, cost, description, created_at
FROM order_changes
WHERE is_last AND NOT deleted
