-- uses: order_changes
WITH compared AS (
    SELECT *, lag(deleted, 1, true) OVER w AS was_absent,
           concat_ws(',',
               if(customer_id IS DISTINCT FROM lag(customer_id) OVER w, 'customer_id', NULL),
               if(product IS DISTINCT FROM lag(product) OVER w, 'product', NULL),
               if(cost IS DISTINCT FROM lag(cost) OVER w, 'cost', NULL),
               if(description IS DISTINCT FROM lag(description) OVER w, 'description', NULL),
               if(created_at IS DISTINCT FROM lag(created_at) OVER w, 'created_at', NULL)
           ) AS changed
    FROM order_changes
    WINDOW w AS (PARTITION BY order_id ORDER BY log_rank)
)
SELECT msg_partition, msg_offset, order_id,
       CASE WHEN deleted THEN 'delete' WHEN was_absent THEN 'first'
            WHEN changed = '' THEN 'repeat' ELSE 'update' END AS change_kind,
       if(change_kind = 'update', changed, NULL) AS changed_fields
FROM compared
