-- uses: log_documents
SELECT topic, date_trunc('hour', msg_timestamp) AS hour_start, count(*) AS messages,
       count(*) - count(msg_value) AS null_values,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       topic IN ('postgres.public.customers', 'postgres.public.orders') AS routed
FROM log_documents
GROUP BY topic, hour_start
