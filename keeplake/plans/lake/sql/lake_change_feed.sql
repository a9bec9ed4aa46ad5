-- uses: landed_orders
WITH states AS (
    SELECT side, o.* EXCLUDE (processed_at)
    FROM (VALUES ('old', TIMESTAMP '2025-02-14'), ('new', TIMESTAMP '2025-02-21'))
        sides(side, moment)
    JOIN landed_orders o ON processed_at <= moment AND order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY side, order_id
        ORDER BY processed_at DESC, customer_id DESC, product DESC, cost DESC, description DESC,
                 created_at DESC) = 1
),
earlier AS (SELECT * EXCLUDE (side) FROM states WHERE side = 'old'),
later AS (SELECT * EXCLUDE (side) FROM states WHERE side = 'new')
SELECT *, 'before' AS change_type FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT *, if(order_id IN (SELECT order_id FROM earlier), 'after', 'insert')
FROM (FROM later EXCEPT FROM earlier)
