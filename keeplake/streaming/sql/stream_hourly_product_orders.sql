-- uses: order_versions
SELECT date_trunc('hour', created_at) AS hour_start, product, count(*) AS order_count,
       sum(cost) AS total_cost, max(cost) AS max_cost
FROM (FROM order_versions QUALIFY log_rank = min(log_rank) OVER (PARTITION BY order_id))
WHERE created_at IS NOT NULL
GROUP BY hour_start, product
