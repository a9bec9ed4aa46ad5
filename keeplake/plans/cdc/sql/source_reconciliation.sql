-- uses: order_changes, latest_landed_orders, source_orders
WITH captured AS (
    SELECT * FROM latest_landed_orders ANTI JOIN order_changes USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, product, cost, description, created_at
    FROM order_changes WHERE is_last AND NOT deleted
),
compared AS (
    SELECT order_id,
           CASE WHEN c.order_id IS NULL THEN 'not_captured'
                WHEN s.order_id IS NULL THEN 'not_in_source' ELSE 'different' END AS finding,
           concat_ws(',',
               if(s.customer_id IS DISTINCT FROM c.customer_id, 'customer_id', NULL),
               if(s.product IS DISTINCT FROM c.product, 'product', NULL),
               if(s.cost IS DISTINCT FROM c.cost, 'cost', NULL),
               if(s.description IS DISTINCT FROM c.description, 'description', NULL),
               if(s.created_at IS DISTINCT FROM c.created_at, 'created_at', NULL)) AS unequal
    FROM source_orders s FULL JOIN captured c USING (order_id)
)
SELECT order_id, finding, if(finding = 'different', unequal, NULL) AS differing_fields
FROM compared
WHERE finding <> 'different' OR unequal <> ''
