-- uses: customer_messages, order_messages
WITH inspected AS (
    SELECT topic, msg_partition, msg_offset, msg_value, value_json, key_id, customer_id AS row_id,
           (birthday IS NULL AND json_type(value_json, '$.payload.birthday') <> 'NULL')
               OR (created_at IS NULL AND json_type(value_json, '$.payload.created_at') <> 'NULL')
               AS mistyped,
           ['name', 'birthday', 'membership_level', 'shipping_address', 'created_at'] AS required
    FROM customer_messages
    UNION ALL
    SELECT topic, msg_partition, msg_offset, msg_value, value_json, key_id, order_id,
           (customer_id IS NULL AND json_type(value_json, '$.payload.customer_id') <> 'NULL')
               OR (cost IS NULL AND json_type(value_json, '$.payload.cost') <> 'NULL')
               OR (created_at IS NULL AND json_type(value_json, '$.payload.created_at') <> 'NULL'),
           ['customer_id', 'product', 'cost', 'description', 'created_at', 'credit_card_number']
    FROM order_messages
)
SELECT topic, msg_partition, msg_offset,
       CASE WHEN msg_value IS NULL THEN if(key_id IS NULL, 'no_key_id', NULL)
            WHEN value_json IS NULL THEN 'not_json'
            WHEN json_type(value_json, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
            WHEN row_id IS NULL THEN 'no_id'
            WHEN mistyped THEN 'wrong_type'
            WHEN NOT list_has_all(json_keys(value_json, '$.payload'), required) THEN 'missing_field'
       END AS reason,
       octet_length(msg_value) AS value_bytes
FROM inspected
WHERE reason IS NOT NULL
