-- uses: customer_messages, order_messages
SELECT 'customers' AS table_name, customer_id AS row_id, count(*) AS landed_rows
FROM customer_messages GROUP BY customer_id
UNION ALL
SELECT 'orders', order_id, count(*) FROM order_messages GROUP BY order_id
