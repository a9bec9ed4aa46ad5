SELECT product, membership_level, list(cost ORDER BY cost) AS costs
FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
WHERE isfinite(cost)
GROUP BY ALL
