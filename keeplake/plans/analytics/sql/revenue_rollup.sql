-- uses: source_orders, source_customers
WITH sales AS (
    SELECT o.created_at::DATE AS order_date, membership_level, product, customer_id, cancelled,
           if(isfinite(cost) AND cost > 0, cost, 0) AS paid
    FROM source_orders o LEFT JOIN source_customers USING (customer_id)
)
SELECT (3 - grouping(order_date) - grouping(membership_level) - grouping(product))::INT AS detail,
       order_date, membership_level, product,
       count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(paid) FILTER (NOT cancelled), 0) AS kept_revenue,
       coalesce(sum(paid) FILTER (cancelled), 0) AS cancelled_revenue
FROM sales
GROUP BY ROLLUP (order_date, membership_level, product)
