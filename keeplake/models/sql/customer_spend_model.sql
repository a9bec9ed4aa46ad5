-- uses: source_customers, source_orders
-- omits: predicted_spend
SELECT c.customer_id,
       coalesce(sum(cost) FILTER (o.created_at >= '2025-02-15' AND o.created_at < '2025-02-22'), 0)
           AS last_week_spend,
       coalesce(sum(cost) FILTER (o.created_at >= '2025-02-22' AND o.created_at < '2025-03-01'), 0)
           AS next_week_spend
FROM source_customers c
LEFT JOIN source_orders o
    ON o.customer_id = c.customer_id AND NOT cancelled AND isfinite(cost) AND cost > 0
WHERE c.created_at < '2025-02-22'
GROUP BY c.customer_id
