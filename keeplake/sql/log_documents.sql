-- Every message, with its key and value as JSON where they are valid.
SELECT topic, msg_partition, msg_offset, msg_value,
       make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp,
       row_number() OVER (ORDER BY topic, msg_partition, msg_offset) AS log_rank,
       CASE WHEN json_valid(decode(msg_key)) THEN decode(msg_key) END AS key_json,
       CASE WHEN json_valid(decode(msg_value)) THEN decode(msg_value) END AS value_json
FROM change_log
