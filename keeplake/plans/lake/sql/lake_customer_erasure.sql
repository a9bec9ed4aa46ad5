-- uses: customer_changes
SELECT customer_id, msg_timestamp AS deleted_at,
       (SELECT count(*) FROM lake_customers l WHERE l.customer_id = c.customer_id) AS customer_rows,
       (SELECT count(*) FROM lake_orders l WHERE l.customer_id = c.customer_id) AS order_rows
FROM customer_changes c
WHERE is_last AND deleted
