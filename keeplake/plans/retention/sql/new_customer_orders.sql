-- uses: source_customers, source_orders
SELECT order_id, customer_id, name, membership_level, c.created_at AS registration_time,
       product, cost, o.created_at AS order_time, cancelled::INT AS is_cancelled,
       coalesce(contains(description, 'cancelled'), false)::INT AS is_cancelled_strict,
       coalesce(o.created_at >= '2025-02-28', false) AS in_window
FROM source_orders o JOIN source_customers c USING (customer_id)
WHERE c.created_at >= '2025-02-28'
