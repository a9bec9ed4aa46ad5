-- uses: customer_changes, landed_customers
SELECT * EXCLUDE (processed_at), 'kept' AS merge_action
FROM landed_customers ANTI JOIN customer_changes USING (customer_id)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY processed_at DESC, name DESC, birthday DESC, membership_level DESC,
             shipping_address DESC, created_at DESC) = 1
UNION ALL
SELECT customer_id, name, birthday, membership_level, shipping_address, created_at,
       if(customer_id IN (SELECT customer_id FROM landed_customers), 'updated', 'inserted')
FROM customer_changes
WHERE is_last AND NOT deleted
