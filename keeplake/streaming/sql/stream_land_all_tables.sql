-- uses: log_documents
WITH entries AS (
    SELECT topic, log_rank, value_json -> '$.payload' AS payload,
           unnest(value_json -> '$.schema.fields[*]') AS entry
    FROM log_documents
),
cells AS (
    SELECT DISTINCT topic, log_rank, entry ->> 'field' AS field_name,
           CASE WHEN (entry ->> 'name') LIKE '%time.Date' THEN 'date'
                WHEN (entry ->> 'name') LIKE '%time.MicroTimestamp' THEN 'timestamp'
                WHEN (entry ->> 'type') LIKE 'int%' THEN 'bigint'
                WHEN (entry ->> 'type') IN ('float', 'double') THEN 'double'
                ELSE 'string' END AS column_type,
           json_extract(payload, '/' || field_name) AS sent
    FROM entries
    WHERE json_type(entry, '$.field') = 'VARCHAR' AND json_type(entry, '$.type') = 'VARCHAR'
      AND field_name <> 'credit_card_number'
),
typed AS (
    SELECT *, try_cast(sent::VARCHAR AS BIGINT) AS whole,
           CASE column_type
               WHEN 'string' THEN sent ->> '$'
               WHEN 'double' THEN CASE
                   WHEN json_type(sent) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                        OR (sent ->> '$') IN ('NaN', 'Infinity', '-Infinity')
                   THEN (try_cast(sent ->> '$' AS DOUBLE) + 0.0)::VARCHAR END
               WHEN 'date' THEN try_cast(whole AS INTEGER)::VARCHAR
               ELSE whole::VARCHAR END AS decoded,
           make_timestamp(CASE column_type
               WHEN 'timestamp' THEN whole
               WHEN 'date' THEN try_cast(whole AS INTEGER) * 86400000000 END) AS moment
    FROM cells
)
SELECT topic, field_name, column_type,
       (SELECT count(*) FROM log_documents d WHERE d.topic = t.topic) AS table_rows,
       count(decoded) AS filled_rows, count(DISTINCT decoded) AS distinct_values,
       min(moment) AS earliest, max(moment) AS latest
FROM typed t
GROUP BY topic, field_name, column_type
