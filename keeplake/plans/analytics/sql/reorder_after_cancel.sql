-- uses: source_orders
SELECT a.order_id, a.customer_id, b.order_id AS next_order_id,
       date_diff('microsecond', a.created_at, b.created_at) / 1e6 AS gap_seconds,
       if(b.order_id IS NULL, NULL, coalesce(a.product = b.product, false)) AS same_product
FROM source_orders a
LEFT JOIN source_orders b
    ON b.customer_id = a.customer_id AND NOT b.cancelled
   AND b.created_at > a.created_at AND b.created_at < a.created_at + INTERVAL 2 HOUR
WHERE a.cancelled AND a.created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.order_id ORDER BY b.created_at, b.order_id) = 1
