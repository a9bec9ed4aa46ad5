-- uses: log_documents
SELECT *,
       try_cast((key_json -> '$.payload.customer_id')::VARCHAR AS BIGINT) AS key_id,
       try_cast((value_json -> '$.payload.customer_id')::VARCHAR AS BIGINT) AS customer_id,
       value_json ->> '$.payload.name' AS name,
       DATE '1970-01-01' + try_cast((value_json -> '$.payload.birthday')::VARCHAR AS INT)
           AS birthday,
       value_json ->> '$.payload.membership_level' AS membership_level,
       value_json ->> '$.payload.shipping_address' AS shipping_address,
       make_timestamp(try_cast((value_json -> '$.payload.created_at')::VARCHAR AS BIGINT))
           AS created_at
FROM log_documents
WHERE topic = 'postgres.public.customers'
