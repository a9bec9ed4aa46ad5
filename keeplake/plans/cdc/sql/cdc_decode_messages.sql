-- uses: customer_messages, order_messages
SELECT topic, msg_partition, msg_offset, msg_timestamp, key_id, msg_value IS NULL AS value_is_null,
       customer_id, name, birthday, membership_level, shipping_address, created_at,
       order_id, product, cost, description
FROM (FROM customer_messages UNION ALL BY NAME FROM order_messages)
