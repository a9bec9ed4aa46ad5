-- uses: source_orders
WITH weekly AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start, product,
           count(*) FILTER (cancelled) AS cancelled_orders, count(*) AS total_orders,
           cancelled_orders / total_orders AS cancelled_share,
           count(DISTINCT customer_id) FILTER (cancelled) AS cancelling_customers
    FROM source_orders
    WHERE product IS NOT NULL AND created_at IS NOT NULL
    GROUP BY week_start, product
    HAVING cancelled_orders > 0
)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY cancelled_orders DESC, product))::INT
           AS product_rank,
       * EXCLUDE (week_start)
FROM weekly
QUALIFY product_rank <= 10
