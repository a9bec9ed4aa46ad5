-- uses: source_orders
SELECT customer_id, product, created_at < '2025-02-22' AS is_early
FROM source_orders
WHERE NOT cancelled AND product IS NOT NULL AND created_at IS NOT NULL
