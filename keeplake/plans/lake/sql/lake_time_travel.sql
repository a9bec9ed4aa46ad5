-- uses: landed_customers
SELECT known_at, c.*
FROM unnest(['2025-02-07', '2025-02-14', '2025-02-21']::TIMESTAMP[]) moments(known_at)
JOIN landed_customers c ON processed_at <= known_at AND customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY known_at, customer_id
    ORDER BY processed_at DESC, name DESC, birthday DESC, membership_level DESC,
             shipping_address DESC, created_at DESC) = 1
