-- uses: customer_messages, order_messages
WITH analyses AS (
    SELECT day + INTERVAL 1 DAY AS moment,
           row_number() OVER (ORDER BY day) - 1 AS processed_batch_id
    FROM (SELECT msg_timestamp::DATE AS day FROM customer_messages
          UNION SELECT msg_timestamp::DATE FROM order_messages)
),
seen_customers AS (
    SELECT moment, customer_id FROM analyses
    JOIN customer_messages ON msg_timestamp < moment AND created_at >= moment - INTERVAL 1 DAY
),
seen_orders AS (
    SELECT moment, processed_batch_id, customer_id, order_id FROM analyses
    JOIN order_messages ON msg_timestamp < moment AND created_at >= moment - INTERVAL 1 DAY
)
SELECT moment AS analysis_timestamp, customer_id, count(order_id) AS total_orders,
       processed_batch_id
FROM seen_customers JOIN seen_orders USING (moment, customer_id)
GROUP BY moment, customer_id, processed_batch_id
