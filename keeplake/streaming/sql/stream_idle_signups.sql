-- uses: order_versions, customer_versions
SELECT DISTINCT customer_id, created_at AS registration_time,
       created_at + INTERVAL 2 HOUR AS idle_at
FROM customer_versions c
WHERE created_at BETWEEN '2025-02-22' AND '2025-02-28 22:00:00'
  AND NOT EXISTS (
      FROM order_versions o
      WHERE o.customer_id = c.customer_id
        AND o.created_at >= c.created_at AND o.created_at < c.created_at + INTERVAL 2 HOUR)
