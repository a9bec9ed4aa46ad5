-- uses: log_documents
SELECT topic, msg_partition, msg_offset + 1 AS first_missing,
       lead(msg_offset) OVER rising - 1 AS last_missing,
       last_missing - msg_offset AS missing_messages,
       msg_timestamp AS before_time, lead(msg_timestamp) OVER rising AS after_time
FROM log_documents
WINDOW rising AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_messages > 0
