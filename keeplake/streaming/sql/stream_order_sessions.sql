-- uses: order_versions
WITH breaks AS (
    SELECT customer_id, order_id, cancelled, created_at,
           created_at > lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at)
                        + INTERVAL 2 HOUR AS after_break
    FROM order_versions
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
),
sessions AS (
    SELECT *,
           count(*) FILTER (after_break) OVER (PARTITION BY customer_id ORDER BY created_at) AS session
    FROM breaks
)
SELECT customer_id, min(created_at) AS first_order_time, max(created_at) AS last_order_time,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (cancelled) AS cancelled_orders
FROM sessions
GROUP BY customer_id, session
