-- uses: source_orders
-- omits: cancel_probability
SELECT order_id, if(created_at < '2025-02-22', 'train', 'test') AS data_split,
       cancelled AS is_cancelled
FROM source_orders
WHERE created_at IS NOT NULL
