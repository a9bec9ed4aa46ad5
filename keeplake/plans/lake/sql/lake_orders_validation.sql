-- uses: landed_orders
SELECT o.*,
       concat_ws(',',
           if(order_id IS NULL, 'null_order_id', NULL),
           if(o.customer_id IS NULL, 'null_customer_id', NULL),
           if(o.customer_id IS NOT NULL AND c.customer_id IS NULL, 'unknown_customer', NULL),
           if(length(product) > 255, 'long_product', NULL),
           if(created_at IS NULL, 'null_created_at', NULL)) AS broken_rules
FROM landed_orders o
LEFT JOIN (SELECT DISTINCT customer_id FROM lake_customers) c ON c.customer_id = o.customer_id
WHERE broken_rules <> ''
