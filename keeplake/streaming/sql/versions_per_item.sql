-- uses: order_versions
SELECT 'customer' AS dimension, customer_id::VARCHAR AS item, count(*) AS versions
FROM order_versions GROUP BY ALL
UNION ALL
SELECT 'product', product, count(*) FROM order_versions GROUP BY ALL
