-- uses: source_orders
SELECT customer_id, count(*) AS total_orders, count(DISTINCT product) AS unique_products,
       avg(cost) AS avg_order_value, sum(cost) AS total_spent,
       count(*) FILTER (cancelled) AS cancelled_orders,
       round(cancelled_orders / total_orders * 100) AS cancellation_rate,
       min(created_at) AS first_order_time, max(created_at) AS last_order_time,
       date_diff('second', first_order_time, last_order_time) / 3600 AS session_duration_hours,
       date_diff('microsecond', first_order_time, last_order_time) / 3600e6 AS exact_duration_hours
FROM source_orders
GROUP BY customer_id
