-- uses: order_versions
SELECT msg_partition, msg_offset, order_id, o.customer_id, cost,
       c.customer_id IS NOT NULL AS known_customer, name, membership_level,
       ['control', 'treatment'][1 + (o.customer_id & 1)] AS test_group
FROM order_versions o LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
