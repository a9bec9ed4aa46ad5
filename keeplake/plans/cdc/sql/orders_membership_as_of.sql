-- uses: customer_versions, landed_customers, source_orders
WITH states AS (
    SELECT customer_id, membership_level, msg_timestamp AS known_at, log_rank FROM customer_versions
    UNION ALL
    SELECT customer_id, membership_level, processed_at, 0 FROM landed_customers
)
SELECT order_id, o.customer_id, created_at AS order_time, membership_level, known_at
FROM source_orders o LEFT JOIN states s ON s.customer_id = o.customer_id AND known_at <= created_at
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY known_at DESC, log_rank DESC, membership_level DESC) = 1
