-- uses: source_orders
-- omits: segment
SELECT customer_id, count(*) AS total_orders, count(DISTINCT product) AS unique_products,
       coalesce(sum(cost) FILTER (isfinite(cost) AND cost > 0), 0) AS spent,
       avg(cancelled::INT) AS cancelled_share
FROM source_orders
GROUP BY customer_id
