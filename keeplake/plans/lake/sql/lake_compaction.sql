-- uses: landed_orders
SELECT order_id, customer_id, product, cost, description, created_at,
       min(processed_at) AS first_processed_at, max(processed_at) AS processed_at,
       count(*) AS copies
FROM landed_orders
WHERE order_id IS NOT NULL OR customer_id IS NOT NULL OR product IS NOT NULL
   OR cost IS NOT NULL OR description IS NOT NULL OR created_at IS NOT NULL
GROUP BY ALL
