-- uses: order_versions, customer_versions
WITH arrived AS (
    SELECT order_id, customer_id, msg_timestamp AS order_arrived_at FROM order_versions
    QUALIFY log_rank = min(log_rank) OVER (PARTITION BY order_id)
),
announced AS (
    SELECT customer_id, min(msg_timestamp) AS customer_arrived_at
    FROM customer_versions GROUP BY customer_id
)
SELECT order_id, customer_id, order_arrived_at, customer_arrived_at,
       date_diff('microsecond', order_arrived_at, customer_arrived_at) / 1e6 AS wait_seconds
FROM arrived LEFT JOIN announced USING (customer_id) ANTI JOIN lake_customers USING (customer_id)
WHERE customer_id IS NOT NULL AND coalesce(customer_arrived_at > order_arrived_at, true)
