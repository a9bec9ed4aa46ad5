-- uses: log_documents
WITH entries AS (
    SELECT topic, log_rank, msg_timestamp, unnest(value_json -> '$.schema.fields[*]') AS entry
    FROM log_documents
),
listed AS (
    SELECT DISTINCT topic, log_rank, msg_timestamp,
           entry ->> 'field' AS field_name, entry ->> 'type' AS wire_type
    FROM entries
    WHERE json_type(entry, '$.field') = 'VARCHAR' AND json_type(entry, '$.type') = 'VARCHAR'
)
SELECT topic, field_name, wire_type, count(*) AS messages,
       min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen,
       count(*) = (SELECT count(DISTINCT log_rank) FROM listed o WHERE o.topic = l.topic) AS in_all,
       CASE topic
           WHEN 'postgres.public.customers' THEN field_name IN (
               'customer_id', 'name', 'birthday', 'membership_level', 'shipping_address',
               'created_at')
           WHEN 'postgres.public.orders' THEN field_name IN (
               'order_id', 'customer_id', 'product', 'cost', 'description', 'created_at',
               'credit_card_number')
           ELSE false
       END AS declared
FROM listed l
GROUP BY topic, field_name, wire_type
