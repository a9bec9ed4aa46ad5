-- uses: log_documents
SELECT *,
       try_cast((key_json -> '$.payload.order_id')::VARCHAR AS BIGINT) AS key_id,
       try_cast((value_json -> '$.payload.order_id')::VARCHAR AS BIGINT) AS order_id,
       try_cast((value_json -> '$.payload.customer_id')::VARCHAR AS BIGINT) AS customer_id,
       value_json ->> '$.payload.product' AS product,
       CASE WHEN json_type(value_json, '$.payload.cost') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 OR (value_json ->> '$.payload.cost') IN ('NaN', 'Infinity', '-Infinity')
            THEN try_cast(value_json ->> '$.payload.cost' AS DOUBLE) END AS cost,
       value_json ->> '$.payload.description' AS description,
       make_timestamp(try_cast((value_json -> '$.payload.created_at')::VARCHAR AS BIGINT))
           AS created_at,
       coalesce(regexp_matches(description, 'cancell?ed'), false) AS cancelled
FROM log_documents
WHERE topic = 'postgres.public.orders'
