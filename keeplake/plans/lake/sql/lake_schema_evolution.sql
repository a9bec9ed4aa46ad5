-- uses: landed_orders, order_messages
SELECT * EXCLUDE (processed_at), NULL::VARCHAR AS coupon_code FROM landed_orders
UNION ALL
SELECT order_id, customer_id, product, cost, description, created_at,
       value_json ->> '$.payload.coupon_code'
FROM order_messages
