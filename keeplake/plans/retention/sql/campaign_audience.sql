-- uses: last_day_tests
SELECT customer_id, name, membership_level, shipping_address,
       orders AS total_orders, cancels AS cancelled_orders,
       (SELECT product FROM source_orders o WHERE o.customer_id = t.customer_id AND cancelled
        ORDER BY o.created_at DESC, order_id DESC LIMIT 1) AS last_cancelled_product
FROM last_day_tests t JOIN source_customers USING (customer_id)
WHERE at_risk AND customer_id & 1 = 1
