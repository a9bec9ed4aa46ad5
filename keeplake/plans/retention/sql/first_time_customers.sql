-- uses: source_customers
SELECT customer_id, name, created_at AS registration_time, membership_level
FROM source_customers
WHERE created_at >= '2025-02-28'
