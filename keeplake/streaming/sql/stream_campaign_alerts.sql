-- uses: order_versions, customer_versions
WITH timed AS (
    SELECT customer_id, order_id, product, cancelled, created_at, msg_timestamp
    FROM order_versions WHERE created_at IS NOT NULL AND customer_id & 1 = 1
),
moments AS (
    SELECT DISTINCT customer_id, msg_timestamp AS moment FROM timed t
    WHERE EXISTS (
        FROM customer_versions c
        WHERE c.customer_id = t.customer_id AND c.msg_timestamp <= t.msg_timestamp
          AND c.created_at >= t.msg_timestamp - INTERVAL 1 DAY)
)
SELECT customer_id, moment AS alert_time, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (cancelled) AS cancelled_orders
FROM moments JOIN timed USING (customer_id)
WHERE msg_timestamp <= moment AND created_at >= moment - INTERVAL 1 DAY
GROUP BY customer_id, moment
HAVING total_orders > 1 AND cancelled_orders * 10 > total_orders * 3
   AND count(DISTINCT product) <= 2
   AND date_diff('second', min(created_at), max(created_at)) < 7200
   AND date_diff('second', max(created_at), moment) < 60
QUALIFY moment = min(moment) OVER (PARTITION BY customer_id)
