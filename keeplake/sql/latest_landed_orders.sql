-- uses: landed_orders
SELECT * EXCLUDE (processed_at) FROM landed_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY processed_at DESC, customer_id DESC, product DESC, cost DESC, description DESC,
             created_at DESC) = 1
