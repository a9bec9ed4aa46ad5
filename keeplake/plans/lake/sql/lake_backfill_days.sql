-- uses: landed_orders, source_orders
-- omits: processed_at
SELECT * EXCLUDE (processed_at), false AS backfilled FROM landed_orders
WHERE created_at IS NULL OR created_at < '2025-02-10' OR created_at >= '2025-02-17'
UNION ALL
SELECT * EXCLUDE (cancelled), true FROM source_orders
WHERE created_at >= '2025-02-10' AND created_at < '2025-02-17'
