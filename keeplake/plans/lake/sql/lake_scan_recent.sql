-- uses: landed_orders
SELECT *, created_at::DATE AS created_date FROM landed_orders WHERE created_at >= '2025-02-21'
